SELECT pk, list_sort(list(other_pk)) AS linked FROM client_matches GROUP BY pk
