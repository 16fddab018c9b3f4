SELECT * EXCLUDE (pk) FROM merged_records
