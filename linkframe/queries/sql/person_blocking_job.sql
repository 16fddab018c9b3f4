SELECT pk, attr_type, bucket_size,
       count(member) OVER smaller AS related_count,
       min(member) OVER smaller AS related_min,
       max(member) OVER smaller AS related_max
FROM (SELECT *, CASE WHEN bucket_size <= 100000 THEN pk END AS member FROM client_sized)
WINDOW smaller AS (PARTITION BY attr_type, std_value ORDER BY pk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
