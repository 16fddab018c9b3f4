SELECT pk AS org_id, entity_id, entity_size FROM firm_entities
