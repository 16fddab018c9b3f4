-- The sets of records that statements work on, and what several statements derive from the raw tables.
dictionary AS (
    SELECT DISTINCT
        upper(regexp_replace(replace(variant_name, 'ß', 'ss'), '^[\x00- ]+|[\x00- ]+\z', '', 'g')) AS variant,
        upper(regexp_replace(replace(canonical_name, 'ß', 'ss'), '^[\x00- ]+|[\x00- ]+\z', '', 'g')) AS canonical
    FROM given_names
    WHERE variant != '' AND canonical != ''
),
attr_types AS (SELECT unnest([0, 1, 2, 3]) AS attr_type),
caps AS (SELECT unnest([10, 100, 1000, 10000, 100000, 1000000])::BIGINT AS cap),
latest_changes AS (
    SELECT * FROM person_changes
    QUALIFY row_number() OVER (PARTITION BY clientid ORDER BY changed_at DESC, change_id DESC) = 1
),
effective_changes AS (
    SELECT c.* FROM latest_changes c ANTI JOIN person p ON p.clientid = c.clientid AND p.updated_at > c.changed_at
),
client_records AS (SELECT clientid AS pk, * FROM person),
merged_records AS (
    SELECT * FROM client_records ANTI JOIN effective_changes USING (clientid)
    UNION ALL
    SELECT clientid, clientid, firstnames, lastnames, identifications, address, birth_date, source_system, notes,
           changed_at
    FROM effective_changes
    WHERE change_type != 'delete'
),
edit_records AS (SELECT change_id AS pk, * FROM person_changes WHERE change_type != 'delete'),
account_records AS (
    SELECT dense_rank() OVER (ORDER BY branch_code, account_no) AS pk, *,
           [firstname] AS firstnames, [lastname] AS lastnames, [identification] AS identifications
    FROM account_holders
    WHERE branch_code IS NOT NULL AND account_no IS NOT NULL
),
request_records AS (
    SELECT DISTINCT request_id AS pk, address,
           [firstname] AS firstnames, [lastname] AS lastnames, [identification] AS identifications
    FROM search_requests
),
requested_ids AS (SELECT DISTINCT request_id, clientid FROM search_requests WHERE clientid IS NOT NULL),
verdicts AS (
    SELECT greatest(left_id, right_id) AS pk, least(left_id, right_id) AS other_pk,
           last(review_id ORDER BY reviewed_at, review_id) AS review_id,
           last(is_match ORDER BY reviewed_at, review_id) AS is_match,
           count(DISTINCT is_match) > 1 AS disputed
    FROM pair_reviews
    WHERE is_match IS NOT NULL AND left_id != right_id
      AND left_id IN (SELECT clientid FROM person) AND right_id IN (SELECT clientid FROM person)
    GROUP BY 1, 2
),
firm_records AS (
    SELECT org_id AS pk, *, nullif(array_to_string(tokens, ' '), '') AS name_key
    FROM (
        SELECT *, list_sort(list_filter(
            list_distinct(regexp_extract_all(upper(strip_accents(name)), '[\pL\pN]+')),
            lambda word: word NOT IN ('THE', 'LTD', 'LIMITED', 'INC', 'INCORPORATED', 'CO', 'COMPANY'))) AS tokens
        FROM (SELECT *, replace(coalesce(org_name, ''), 'ß', 'ss') AS name FROM organizations)
    )
),
firm_keys AS (
    SELECT pk, 0 AS attr_type, name_key AS std_value FROM firm_records WHERE name_key IS NOT NULL
    UNION SELECT pk, 1, registry_no::VARCHAR FROM firm_records WHERE registry_no > 0
    UNION SELECT pk, 2, unnest(list_distinct(map_values(contacts))) FROM firm_records
    UNION SELECT pk, 3, length(site.street) || ' ' || site.street || site.postcode FROM firm_records
          WHERE site.street IS NOT NULL AND site.postcode IS NOT NULL
)
