SELECT * FROM client_buckets
