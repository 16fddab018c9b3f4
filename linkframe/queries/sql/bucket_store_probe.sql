SELECT pk AS request_id, attr_type, std_value, coalesce(b.bucket_size, 0) AS bucket_size,
       IF(b.bucket_size IS NULL, [], b.members) AS members
FROM request_keys LEFT JOIN client_buckets b USING (attr_type, std_value)
