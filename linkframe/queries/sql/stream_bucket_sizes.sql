SELECT attr_type, std_value, count(*) AS bucket_size, count(*) > 100 AS oversized
FROM edit_keys JOIN latest_changes ON pk = change_id
GROUP BY attr_type, std_value
