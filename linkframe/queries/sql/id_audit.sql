SELECT branch_code, account_no,
       CASE WHEN branch_code IS NULL THEN 'null_branch_code' WHEN account_no IS NULL THEN 'null_account_no'
            WHEN count(*) > 1 THEN 'conflicting' WHEN sum(copies) > 1 THEN 'repeated' END AS problem,
       sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM account_holders GROUP BY ALL)
GROUP BY branch_code, account_no
HAVING problem IS NOT NULL
