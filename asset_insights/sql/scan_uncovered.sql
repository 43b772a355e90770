SELECT x.* FROM assets x
WHERE (x.id_type, x.account_id) IN (SELECT (id_type, account_id) FROM wanted)
  AND upper(trim(x.coverage)) = 'NOT COVERED'
