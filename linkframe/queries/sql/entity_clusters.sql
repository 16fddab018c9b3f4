SELECT * FROM client_entities
