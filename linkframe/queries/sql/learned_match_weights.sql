WITH filled AS (SELECT DISTINCT pk, attr_type FROM client_keys),
counted AS (
    SELECT v.pk, v.other_pk, a.attr_type, is_match
    FROM verdicts v JOIN filled a USING (pk) SEMI JOIN filled b ON b.pk = v.other_pk AND b.attr_type = a.attr_type
)
SELECT attr_type, count(*) FILTER (is_match) AS true_pairs, count(*) FILTER (NOT is_match) AS false_pairs,
       (count(rarest) FILTER (is_match) + 1) / (true_pairs + 2) AS m_prob,
       (count(rarest) FILTER (NOT is_match) + 1) / (false_pairs + 2) AS u_prob,
       log2(m_prob / u_prob) AS agree_weight, log2((1 - m_prob) / (1 - u_prob)) AS disagree_weight
FROM attr_types LEFT JOIN counted USING (attr_type) LEFT JOIN verdict_agreements USING (pk, other_pk, attr_type)
GROUP BY attr_type
