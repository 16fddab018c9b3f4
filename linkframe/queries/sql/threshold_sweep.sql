SELECT threshold,
       count(*) FILTER (predicted AND is_match) AS true_pos,
       count(*) FILTER (predicted AND NOT is_match) AS false_pos,
       count(*) FILTER (NOT predicted AND is_match) AS false_neg,
       count(*) FILTER (NOT predicted AND NOT is_match) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS match_recall,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM (
    SELECT threshold, is_match, candidate AND score >= threshold AS predicted
    FROM (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS threshold) LEFT JOIN evidence ON true
)
GROUP BY threshold
