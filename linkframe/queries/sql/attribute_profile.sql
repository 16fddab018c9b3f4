SELECT attr_type, count(DISTINCT pk) AS records_with,
       (SELECT count(*) FROM person) - count(DISTINCT pk) AS records_without,
       count(pk) AS key_count, count(DISTINCT std_value) AS buckets, count(*) FILTER (bucket_size = 1) AS singletons,
       coalesce(max(bucket_size), 0) AS largest_size,
       first(std_value ORDER BY bucket_size DESC, std_value) AS largest_value
FROM attr_types LEFT JOIN client_sized USING (attr_type)
GROUP BY attr_type
