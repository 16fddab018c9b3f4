WITH present AS (
    SELECT entity_id, coalesce(source_system, '') AS source, count(*) AS records
    FROM client_entities JOIN client_records USING (pk)
    GROUP BY ALL
)
SELECT a.source AS system_a, b.source AS system_b, count(*) AS entity_count,
       sum(IF(a.source = b.source, a.records, a.records + b.records))::BIGINT AS record_count
FROM present a JOIN present b USING (entity_id)
WHERE a.source < b.source OR a.source = b.source AND a.records > 1
GROUP BY ALL
