WITH RECURSIVE residents AS (
    SELECT DISTINCT entity_id, a.std_value AS address, s.std_value AS surname
    FROM client_sized a JOIN client_keys s USING (pk) JOIN client_entities USING (pk)
    WHERE a.attr_type = 3 AND a.bucket_size <= 100 AND s.attr_type = 1
),
housemates AS MATERIALIZED (
    SELECT DISTINCT a.entity_id, b.entity_id AS mate FROM residents a JOIN residents b USING (address, surname)
),
reach(entity_id, origin) AS (
    SELECT entity_id, entity_id FROM client_entities
    UNION SELECT mate, origin FROM reach JOIN housemates USING (entity_id) WHERE mate > origin
)
SELECT h.*, count(*) OVER home AS household_entities, (sum(entity_size) OVER home)::BIGINT AS household_records
FROM (SELECT entity_id, min(origin) AS household_id FROM reach GROUP BY entity_id) h
JOIN client_entities e ON e.pk = h.entity_id
WINDOW home AS (PARTITION BY household_id)
