SELECT pk, count(bucket_size) AS key_count, count(*) FILTER (bucket_size > 100) AS oversized_keys,
       CASE WHEN key_count = 0 THEN 'no_values' WHEN oversized_keys > 0 THEN 'oversized' ELSE 'unique' END AS reason
FROM client_records LEFT JOIN client_sized USING (pk)
WHERE pk NOT IN (SELECT unnest([pk, other_pk]) FROM client_proposals)
GROUP BY pk
