SELECT clientid, coalesce(list_sort(list(std_value) FILTER (attr_type = 1)), []) AS codes
FROM client_records LEFT JOIN client_keys USING (pk)
GROUP BY clientid
