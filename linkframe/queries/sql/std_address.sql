SELECT clientid, std_value AS std_address FROM client_records LEFT JOIN client_addresses USING (address)
