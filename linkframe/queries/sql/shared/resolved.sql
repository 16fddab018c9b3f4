-- The buckets, candidate pairs, matches and entities of ${set}_keys, with a cap of 100 and a threshold of 4.
${set}_sized AS (
    SELECT *, count(*) OVER (PARTITION BY attr_type, std_value) AS bucket_size FROM ${set}_keys
),
${set}_buckets AS (
    SELECT attr_type, std_value, count(*) AS bucket_size, count(*) > 100 AS oversized,
           CASE WHEN count(*) <= 100 THEN list_sort(list(pk)) END AS members
    FROM ${set}_keys
    GROUP BY attr_type, std_value
),
${set}_proposals AS (
    SELECT a.pk, b.pk AS other_pk, attr_type, bucket_size
    FROM ${set}_sized a JOIN ${set}_sized b USING (attr_type, std_value, bucket_size)
    WHERE a.pk > b.pk AND a.bucket_size <= 100 AND b.bucket_size <= 100
),
${set}_agreements AS (
    SELECT p.pk, p.other_pk, a.attr_type, min(a.bucket_size) AS rarest
    FROM (SELECT DISTINCT pk, other_pk FROM ${set}_proposals) p
    JOIN ${set}_sized a USING (pk)
    SEMI JOIN ${set}_keys b ON b.pk = p.other_pk AND b.attr_type = a.attr_type AND b.std_value = a.std_value
    GROUP BY ALL
),
${set}_scored AS (
    SELECT pk, other_pk, sum(${weights}[attr_type + 1])::INT AS score, list_sort(list(attr_type)) AS agreed_types
    FROM ${set}_agreements
    GROUP BY pk, other_pk
),
${set}_matches AS (SELECT * FROM ${set}_scored WHERE score >= 4),
${set}_links AS (
    SELECT pk, other_pk, score FROM ${set}_matches UNION ALL SELECT other_pk, pk, score FROM ${set}_matches
),
${set}_reach(pk, origin) AS (
    SELECT pk, pk FROM ${set}_records ANTI JOIN ${set}_matches USING (pk)
    UNION
    SELECT other_pk, origin FROM ${set}_reach JOIN ${set}_links USING (pk) WHERE other_pk > origin
),
${set}_entities AS (
    SELECT pk, min(origin) AS entity_id, count(*) OVER (PARTITION BY min(origin)) AS entity_size
    FROM ${set}_reach
    GROUP BY pk
)
