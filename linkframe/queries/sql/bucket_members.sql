SELECT attr_type, std_value, count(*) AS bucket_size, count(*) > 100000 AS oversized,
       CASE WHEN count(*) <= 100000 THEN list_sort(list(pk)) END AS members
FROM client_keys
GROUP BY attr_type, std_value
