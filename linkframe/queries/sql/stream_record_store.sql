SELECT clientid, change_id, changed_at, change_type = 'delete' AS deleted, change_count,
       IF(deleted, NULL, c.firstnames) AS firstnames, IF(deleted, NULL, c.lastnames) AS lastnames,
       IF(deleted, NULL, c.identifications) AS identifications, IF(deleted, NULL, c.address) AS address
FROM latest_changes c
JOIN (SELECT clientid, count(DISTINCT change_id) AS change_count FROM person_changes GROUP BY clientid) USING (clientid)
