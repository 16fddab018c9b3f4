SELECT * FROM client_records
