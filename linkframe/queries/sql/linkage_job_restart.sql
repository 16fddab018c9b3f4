SELECT pk, coalesce(listings, 0) AS listed_in, coalesce(partners, []) AS linked
FROM client_records
LEFT JOIN (SELECT pk, count(*) AS listings FROM client_sized WHERE bucket_size <= 100 GROUP BY pk) USING (pk)
LEFT JOIN (SELECT pk, list_sort(list(other_pk)) AS partners FROM client_matches GROUP BY pk) USING (pk)
