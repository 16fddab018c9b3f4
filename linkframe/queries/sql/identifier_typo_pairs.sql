WITH variants AS (
    SELECT DISTINCT std_value, bucket_size, left(std_value, place - 1) || substr(std_value, place + 1) AS shortened
    FROM (SELECT *, unnest(generate_series(1, length(std_value) + 1)) AS place FROM client_buckets WHERE attr_type = 2)
)
SELECT DISTINCT a.std_value AS value_a, b.std_value AS value_b,
       CASE WHEN length(value_a) != length(value_b) THEN 'insertion'
            WHEN levenshtein(value_a, value_b) = 1 THEN 'substitution' ELSE 'transposition' END AS edit_kind,
       a.bucket_size AS records_a, b.bucket_size AS records_b
FROM variants a JOIN variants b USING (shortened)
WHERE a.std_value < b.std_value AND damerau_levenshtein(a.std_value, b.std_value) = 1
