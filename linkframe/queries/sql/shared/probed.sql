-- The clients that each of ${set}_records is compared with, and their scores.
${set}_scored AS (
    SELECT p.pk, p.clientid, list_sum(list_transform(list(DISTINCT c.attr_type), lambda t: [1, 1, 3, 2][t + 1]))::INT
        AS score
    FROM (
        SELECT DISTINCT k.pk, c.pk AS clientid
        FROM ${set}_keys k JOIN client_sized c USING (attr_type, std_value)
        WHERE c.bucket_size <= 100
    ) p
    JOIN client_keys c ON c.pk = p.clientid
    SEMI JOIN ${set}_keys k ON k.pk = p.pk AND k.attr_type = c.attr_type AND k.std_value = c.std_value
    GROUP BY p.pk, p.clientid
)
