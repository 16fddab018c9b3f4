WITH recorded AS (
    SELECT clientid, attr_name, attr_value FROM person_attributes SEMI JOIN person USING (clientid)
    UNION SELECT clientid, 'firstname', unnest(firstnames) FROM person
    UNION SELECT clientid, 'lastname', unnest(lastnames) FROM person
    UNION SELECT clientid, 'identification', unnest(identifications) FROM person
    UNION SELECT clientid, 'address', address FROM person
)
SELECT clientid,
       list_sort(list_distinct(list(CASE attr_name WHEN 'firstname' THEN attr_value END))) AS firstnames,
       list_sort(list_distinct(list(CASE attr_name WHEN 'lastname' THEN attr_value END))) AS lastnames,
       list_sort(list_distinct(list(CASE attr_name WHEN 'identification' THEN attr_value END))) AS identifications,
       list_sort(list_distinct(list(CASE attr_name WHEN 'address' THEN attr_value END))) AS addresses
FROM recorded
GROUP BY clientid
