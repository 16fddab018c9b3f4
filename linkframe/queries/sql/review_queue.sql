SELECT greatest(a.entity_id, b.entity_id) AS entity_id, least(a.entity_id, b.entity_id) AS other_entity_id,
       count(*) AS near_misses, min(p.pk) AS pk, first(p.other_pk ORDER BY p.pk, p.other_pk) AS other_pk
FROM (SELECT * FROM client_scored ANTI JOIN verdicts USING (pk, other_pk) WHERE score = 3) p
JOIN client_entities a ON a.pk = p.pk
JOIN client_entities b ON b.pk = p.other_pk
WHERE a.entity_id != b.entity_id
GROUP BY 1, 2
