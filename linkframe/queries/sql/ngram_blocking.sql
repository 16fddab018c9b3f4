WITH grams AS (
    SELECT DISTINCT pk, substr(name_key, place, 5) AS gram
    FROM (SELECT pk, name_key, unnest(generate_series(1, greatest(length(name_key) - 4, 1))) AS place FROM firm_records)
    WHERE name_key IS NOT NULL
),
usable AS (SELECT * FROM grams QUALIFY count(*) OVER (PARTITION BY gram) <= 100)
SELECT a.pk, b.pk AS other_pk, count(*) AS shared_grams
FROM usable a JOIN usable b USING (gram)
WHERE a.pk > b.pk
GROUP BY ALL
HAVING count(*) >= 3
