WITH edits AS (
    SELECT pk, clientid, date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start FROM edit_records
)
SELECT week_start, attr_type, std_value, count(DISTINCT clientid) AS value_clients, week_clients
FROM edits
JOIN edit_keys USING (pk)
JOIN (SELECT week_start, count(DISTINCT clientid) AS week_clients FROM edits GROUP BY week_start) USING (week_start)
GROUP BY ALL
HAVING value_clients >= 3 AND 100 * value_clients >= week_clients
