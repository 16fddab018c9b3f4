SELECT pk, other_pk,
       CASE WHEN a.score IS NULL THEN 'added' WHEN b.score IS NULL THEN 'removed' ELSE 'kept' END AS status,
       a.score AS old_score, b.score AS new_score
FROM client_matches a FULL JOIN merged_matches b USING (pk, other_pk)
