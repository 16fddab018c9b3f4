SELECT pk, other_pk, count(*)::INT AS agreeing_types,
       sum(log2((SELECT count(*) FROM person) / rarest) ORDER BY attr_type) AS weight
FROM client_agreements
GROUP BY pk, other_pk
