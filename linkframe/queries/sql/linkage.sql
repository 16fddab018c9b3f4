SELECT pk, list(other_pk ORDER BY other_pk) AS linked, list(score ORDER BY other_pk) AS scores
FROM client_matches
GROUP BY pk
