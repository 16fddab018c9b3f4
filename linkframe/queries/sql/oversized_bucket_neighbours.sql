WITH placed AS (
    SELECT pk, attr_type, std_value, row_number() OVER (
        PARTITION BY attr_type, std_value ORDER BY birth_date NULLS LAST, code NULLS LAST, pk) AS place
    FROM client_sized
    JOIN client_records USING (pk)
    LEFT JOIN (SELECT pk, min(std_value) AS code FROM client_keys WHERE attr_type = 1 GROUP BY pk) USING (pk)
    WHERE bucket_size > 100
),
pairs AS (
    SELECT greatest(a.pk, b.pk) AS pk, least(a.pk, b.pk) AS other_pk, min(gap) AS gap
    FROM (SELECT *, unnest([1, 2, 3]) AS gap FROM placed) a
    JOIN placed b ON a.attr_type = b.attr_type AND a.std_value = b.std_value AND a.place - gap = b.place
    GROUP BY 1, 2
),
agreements AS (
    SELECT DISTINCT p.*, a.attr_type
    FROM pairs p
    JOIN client_keys a USING (pk)
    SEMI JOIN client_keys b ON b.pk = p.other_pk AND b.attr_type = a.attr_type AND b.std_value = a.std_value
)
SELECT pk, other_pk, gap, sum([1, 1, 3, 2][attr_type + 1])::INT AS score FROM agreements GROUP BY ALL
