WITH named AS MATERIALIZED (
    SELECT pk, entity_id, min(name) AS name
    FROM client_names JOIN client_entities USING (pk)
    GROUP BY pk, entity_id
    HAVING count(*) = 1
)
SELECT least(a.name, b.name) AS name_a, greatest(a.name, b.name) AS name_b, count(*) AS match_count,
       count(DISTINCT a.entity_id) AS entity_count, bool_or(list_contains(agreed_types, 0)) AS already_known
FROM client_matches m JOIN named a USING (pk) JOIN named b ON b.pk = m.other_pk
GROUP BY 1, 2
HAVING bool_or(a.name != b.name)
