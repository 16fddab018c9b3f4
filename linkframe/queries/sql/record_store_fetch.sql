SELECT r.*, p.clientid IS NOT NULL AS found, p.* EXCLUDE (clientid)
FROM requested_ids r LEFT JOIN person p ON p.clientid = r.clientid
