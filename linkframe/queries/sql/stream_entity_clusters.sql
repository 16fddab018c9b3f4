SELECT * FROM merged_entities
