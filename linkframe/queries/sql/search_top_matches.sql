SELECT pk AS request_id, (row_number() OVER (PARTITION BY pk ORDER BY score DESC, clientid))::INT AS place,
       clientid, score
FROM request_scored
QUALIFY place <= 5
