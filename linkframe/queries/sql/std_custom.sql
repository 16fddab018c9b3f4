SELECT org_id, tokens, name_key FROM firm_records
