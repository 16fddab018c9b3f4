SELECT attr_type, cap,
       count(DISTINCT std_value) FILTER (bucket_size <= cap) AS kept_buckets,
       count(DISTINCT std_value) FILTER (bucket_size > cap) AS oversized_buckets,
       coalesce(sum(bucket_size - 1) FILTER (bucket_size <= cap) // 2, 0)::BIGINT AS comparisons,
       count(DISTINCT pk) FILTER (bucket_size BETWEEN 2 AND cap) AS records_reached
FROM attr_types LEFT JOIN client_sized USING (attr_type), caps
GROUP BY attr_type, cap
