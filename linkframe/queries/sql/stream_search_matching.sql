SELECT pk AS request_id,
       CASE WHEN pk NOT IN (SELECT pk FROM request_keys) THEN 'no_values'
            ELSE ['none', 'one', 'several'][least(count(score), 2) + 1] END AS outcome,
       list_sort(list_distinct(list(clientid))) AS matches, max(score) AS best_score
FROM request_records LEFT JOIN (SELECT * FROM request_scored WHERE score >= 4) USING (pk)
GROUP BY pk
