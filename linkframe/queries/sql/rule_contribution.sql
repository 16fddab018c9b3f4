WITH proposed AS (
    SELECT attr_type, score >= 4 AS is_match, count(*) OVER (PARTITION BY pk, other_pk) = 1 AS is_sole
    FROM (SELECT DISTINCT pk, other_pk, attr_type FROM client_proposals) JOIN client_scored USING (pk, other_pk)
)
SELECT attr_type, count(is_sole) AS candidates, count(*) FILTER (is_sole) AS sole_candidates,
       count(*) FILTER (is_match) AS matches, count(*) FILTER (is_match AND is_sole) AS sole_matches
FROM attr_types LEFT JOIN proposed USING (attr_type)
GROUP BY attr_type
