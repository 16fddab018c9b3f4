-- What the matching rules say about each verdict.
verdict_agreements AS (
    SELECT v.pk, v.other_pk, a.attr_type, min(a.bucket_size) AS rarest
    FROM verdicts v
    JOIN client_sized a USING (pk)
    SEMI JOIN client_keys b ON b.pk = v.other_pk AND b.attr_type = a.attr_type AND b.std_value = a.std_value
    GROUP BY ALL
),
evidence AS (
    SELECT v.*, coalesce(sum([1, 1, 3, 2][attr_type + 1]), 0)::INT AS score, min(rarest) AS smallest_bucket,
           coalesce(min(rarest) <= 100, false) AS candidate
    FROM verdicts v LEFT JOIN verdict_agreements USING (pk, other_pk)
    GROUP BY ALL
)
