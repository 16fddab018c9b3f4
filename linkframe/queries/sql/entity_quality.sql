WITH links AS (
    SELECT entity_id, entity_size AS record_count, count(*) AS link_count,
           count(*) / (entity_size * (entity_size - 1) / 2) AS density,
           min(score) AS min_score, avg(score) AS mean_score
    FROM client_matches JOIN client_entities USING (pk)
    GROUP BY entity_id, entity_size
),
variety AS (
    SELECT entity_id, count(DISTINCT birth_date) AS birth_dates,
           count(DISTINCT std_value) FILTER (attr_type = 2) AS identifiers,
           count(DISTINCT std_value) FILTER (attr_type = 3) AS addresses
    FROM client_entities JOIN client_records USING (pk) LEFT JOIN client_keys USING (pk)
    GROUP BY entity_id
)
SELECT * FROM links JOIN variety USING (entity_id)
