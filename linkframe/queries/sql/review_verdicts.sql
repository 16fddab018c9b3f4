SELECT * EXCLUDE (smallest_bucket) FROM evidence
