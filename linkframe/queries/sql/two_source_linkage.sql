SELECT branch_code, account_no, first(clientid ORDER BY score DESC, clientid) AS clientid, max(score) AS score,
       count(score) AS match_count
FROM (SELECT DISTINCT pk, branch_code, account_no FROM account_records)
LEFT JOIN (SELECT * FROM account_scored WHERE score >= 4) USING (pk)
GROUP BY branch_code, account_no
