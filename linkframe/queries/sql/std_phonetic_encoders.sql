WITH letters AS (SELECT pk, regexp_replace(strip_accents(name), '[^A-Z]', '', 'g') AS name FROM client_surnames),
digits AS (
    SELECT pk, name, string_split(translate(left(name, 1) || regexp_replace(name[2:], '[HW]', '', 'g'),
                                            'BFPVCGJKQSXZDTLMNRAEIOUYHW', '11112222222233455600000000'), '') AS digits
    FROM letters
    WHERE name != ''
),
codes AS (
    SELECT pk, 'soundex' AS encoder, rpad(left(name, 1) || array_to_string(
        list_filter(digits, lambda digit, i: i > 1 AND digit NOT IN ('0', digits[i - 1])), ''), 4, '0') AS code
    FROM digits
    UNION SELECT pk, 'double_metaphone_both', unnest([code, alternate]) FROM client_codes
)
SELECT pk AS clientid, encoder, code FROM codes WHERE code != ''
