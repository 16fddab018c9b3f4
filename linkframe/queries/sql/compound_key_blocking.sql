WITH compounds AS (
    SELECT pk, 'name' AS kind, s.std_value AS code, g.std_value AS part
    FROM client_keys s JOIN client_keys g USING (pk)
    WHERE s.attr_type = 1 AND g.attr_type = 0
    UNION ALL
    SELECT pk, 'birth', std_value, birth_date::VARCHAR
    FROM client_keys JOIN client_records USING (pk)
    WHERE attr_type = 1 AND birth_date IS NOT NULL
),
usable AS (SELECT * FROM compounds QUALIFY count(*) OVER (PARTITION BY kind, code, part) <= 100)
SELECT a.pk, b.pk AS other_pk, bool_or(kind = 'name') AS by_name, bool_or(kind = 'birth') AS by_birth
FROM usable a JOIN usable b USING (kind, code, part)
WHERE a.pk > b.pk
GROUP BY ALL
