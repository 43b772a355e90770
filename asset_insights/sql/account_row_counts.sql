, a AS (SELECT x.* FROM assets x JOIN wanted w USING (id_type, account_id))
SELECT * FROM (
  SELECT 'uncovered' AS dataset, id_type, account_id, count(*) FILTER (WHERE upper(trim(coverage)) = 'NOT COVERED') AS rows
  FROM a GROUP BY 2, 3
  UNION ALL SELECT 'coverage', id_type, account_id, count(*) FROM a GROUP BY 2, 3
  UNION ALL SELECT 'contracts', id_type, account_id, count(DISTINCT contract_number) FROM a GROUP BY 2, 3
  UNION ALL SELECT 'appliances', x.id_type, x.account_id, count(*)
            FROM telemetry x JOIN wanted w USING (id_type, account_id) GROUP BY 2, 3)
WHERE rows > 0
