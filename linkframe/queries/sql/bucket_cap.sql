SELECT attr_type, std_value, bucket_size, bucket_size * (bucket_size - 1) // 2 AS skipped_pairs,
       count(*) FILTER (pk NOT IN (SELECT pk FROM client_sized WHERE bucket_size BETWEEN 2 AND 100)) AS stranded
FROM client_sized
WHERE bucket_size > 100
GROUP BY attr_type, std_value, bucket_size
