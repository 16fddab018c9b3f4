SELECT pk,
       coalesce(list_sort(list(std_value) FILTER (attr_type = 0)), []) AS std_0,
       coalesce(list_sort(list(std_value) FILTER (attr_type = 1)), []) AS std_1,
       coalesce(list_sort(list(std_value) FILTER (attr_type = 2)), []) AS std_2,
       min(std_value) FILTER (attr_type = 3) AS std_3
FROM client_records LEFT JOIN client_keys USING (pk)
GROUP BY pk
