-- The distinct standardized values of ${set}_records.
${set}_names AS (
    SELECT DISTINCT pk, upper(regexp_replace(replace(raw, 'ß', 'ss'), '^[\x00- ]+|[\x00- ]+\z', '', 'g')) AS name
    FROM (SELECT pk, unnest(firstnames) AS raw FROM ${set}_records)
    WHERE name != ''
),
${set}_addresses AS (
    SELECT address, string_agg(coalesce(short_form, word), ' ' ORDER BY place) AS std_value
    FROM (
        SELECT address, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (
            SELECT DISTINCT address, regexp_extract_all(upper(replace(address, 'ß', 'ss')), '[\pL\pM\pN]+') AS words
            FROM ${set}_records
        )
    ) LEFT JOIN address_terms ON word = long_form
    GROUP BY address
),
${set}_keys AS (
    SELECT pk, 0 AS attr_type, coalesce(canonical, name) AS std_value
    FROM ${set}_names LEFT JOIN dictionary ON name = variant
    UNION
    SELECT pk, 1, code FROM ${set}_codes WHERE code != ''
    UNION
    SELECT pk, 2, upper(regexp_replace(raw, '[^A-Za-z0-9]', '', 'g'))
    FROM (SELECT pk, unnest(identifications) AS raw FROM ${set}_records)
    WHERE regexp_matches(raw, '[A-Za-z1-9]')
    UNION
    SELECT pk, 3, std_value FROM ${set}_records JOIN ${set}_addresses USING (address)
)
