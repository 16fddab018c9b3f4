SELECT * FROM merged_buckets
