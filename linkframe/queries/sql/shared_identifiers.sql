SELECT std_value, sum(records)::BIGINT AS record_count, count(*) AS entity_count,
       first(entity_id ORDER BY records DESC, entity_id) AS main_entity_id, max(records) AS main_records
FROM (
    SELECT std_value, entity_id, count(*) AS records
    FROM client_keys JOIN client_entities USING (pk)
    WHERE attr_type = 2
    GROUP BY ALL
)
GROUP BY std_value
HAVING count(*) > 1
