SELECT w.id_type AS requested_type, w.id_type, w.account_id, count(*) AS cases
FROM wanted w JOIN support_cases c ON c.flag = w.id_type AND c.account_id = w.account_id
WHERE w.id_type <> 'CR' GROUP BY 1, 2, 3
UNION ALL
SELECT 'CR', 'GU', w.account_id, count(*)
FROM wanted w JOIN support_cases c ON c.flag = 'GU' AND c.party_id = w.account_id
WHERE w.id_type = 'CR' GROUP BY 3
