SELECT * FROM client_matches
