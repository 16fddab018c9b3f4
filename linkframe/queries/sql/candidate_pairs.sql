SELECT pk, other_pk, count(*) AS shared_buckets, min(bucket_size) AS smallest_bucket FROM client_proposals GROUP BY ALL
