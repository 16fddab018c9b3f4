WITH usable AS (
    SELECT * FROM (SELECT pk, tokens, unnest(tokens) AS token FROM firm_records)
    QUALIFY count(*) OVER (PARTITION BY token) <= 100
)
SELECT a.pk, b.pk AS other_pk, count(*) AS usable_tokens,
       min(len(list_intersect(a.tokens, b.tokens)) / list_unique(a.tokens || b.tokens)) AS similarity
FROM usable a JOIN usable b USING (token)
WHERE a.pk > b.pk
GROUP BY ALL
