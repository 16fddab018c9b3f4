WITH log AS (
    SELECT pk, a.entity_id AS old_entity_id, b.entity_id AS new_entity_id
    FROM client_entities a FULL JOIN merged_entities b USING (pk)
)
SELECT *,
       old_entity_id IS NOT NULL AND count(DISTINCT new_entity_id) OVER (PARTITION BY old_entity_id) > 1 AS was_split,
       new_entity_id IS NOT NULL AND count(DISTINCT old_entity_id) OVER (PARTITION BY new_entity_id) > 1 AS was_merged
FROM log
