SELECT pk, attr_type, bucket_size, list_filter(coalesce(members, []), lambda member: member < pk) AS related
FROM client_keys JOIN client_buckets USING (attr_type, std_value)
