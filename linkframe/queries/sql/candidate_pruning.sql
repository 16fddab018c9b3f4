WITH choices AS (
    SELECT *
    FROM (
        SELECT *, unnest([pk, other_pk]) AS chooser, unnest([other_pk, pk]) AS partner
        FROM (SELECT pk, other_pk, sum(1000000 // bucket_size)::BIGINT AS weight FROM client_proposals GROUP BY ALL)
    )
    QUALIFY row_number() OVER (PARTITION BY chooser ORDER BY weight DESC, partner) <= 3
)
SELECT pk, other_pk, weight, count(*) = 2 AS mutual FROM choices GROUP BY ALL
