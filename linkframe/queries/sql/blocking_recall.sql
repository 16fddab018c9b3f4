SELECT cap, count(pk) AS true_pairs, count(*) FILTER (smallest_bucket <= cap) AS found,
       count(*) FILTER (smallest_bucket > cap) AS lost_to_cap, count(pk) - count(smallest_bucket) AS no_shared_value,
       found / nullif(true_pairs, 0) AS recall
FROM caps LEFT JOIN evidence ON is_match
GROUP BY cap
