SELECT *, count(*) OVER (PARTITION BY block_key) AS bucket_size
FROM (
    SELECT DISTINCT branch_code, account_no, try_cast(right(digits, 10) AS BIGINT) AS block_key
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM account_records)
    WHERE length(digits) >= 10 AND block_key > 0
)
