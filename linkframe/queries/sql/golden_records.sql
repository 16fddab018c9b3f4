WITH votes AS (
    SELECT pk, 'given_name' AS field, std_value AS choice FROM client_keys WHERE attr_type = 0
    UNION ALL SELECT pk, 'identifier', std_value FROM client_keys WHERE attr_type = 2
    UNION ALL SELECT pk, 'surname', name FROM client_surnames WHERE name != ''
    UNION ALL SELECT pk, 'birth_date', birth_date::VARCHAR FROM client_records WHERE birth_date IS NOT NULL
),
winners AS (
    SELECT entity_id,
           first(choice ORDER BY voters DESC, choice) FILTER (field = 'given_name') AS given_name,
           first(choice ORDER BY voters DESC, choice) FILTER (field = 'surname') AS surname,
           first(choice ORDER BY voters DESC, choice) FILTER (field = 'birth_date') AS born,
           list_sort(list(choice) FILTER (field = 'identifier')) AS numbers
    FROM (SELECT entity_id, field, choice, count(*) AS voters FROM votes JOIN client_entities USING (pk) GROUP BY ALL)
    GROUP BY entity_id
),
homes AS (
    SELECT entity_id, count(*) AS record_count,
           first(address ORDER BY updated_at DESC NULLS LAST, pk DESC) FILTER (std_value IS NOT NULL) AS address
    FROM client_entities JOIN client_records USING (pk) LEFT JOIN client_addresses USING (address)
    GROUP BY entity_id
)
SELECT entity_id, record_count, given_name, surname, born::DATE AS birth_date, address,
       coalesce(numbers, []) AS identifiers
FROM homes LEFT JOIN winners USING (entity_id)
