SELECT clientid, coalesce(list_sort(list(std_value) FILTER (attr_type = 0)), []) AS std_names
FROM client_records LEFT JOIN client_keys USING (pk)
GROUP BY clientid
