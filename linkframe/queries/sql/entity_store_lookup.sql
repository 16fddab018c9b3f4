WITH relatives AS (
    SELECT pk AS clientid, entity_id, coalesce(partners, []) AS direct, members
    FROM client_entities
    JOIN (SELECT entity_id, list_sort(list(pk)) AS members FROM client_entities GROUP BY entity_id) USING (entity_id)
    LEFT JOIN (SELECT pk, list_sort(list(other_pk)) AS partners FROM client_links GROUP BY pk) USING (pk)
)
SELECT request_id, clientid, entity_id, direct,
       list_filter(members, lambda member: member != clientid AND NOT list_contains(direct, member)) AS indirect
FROM requested_ids LEFT JOIN relatives USING (clientid)
