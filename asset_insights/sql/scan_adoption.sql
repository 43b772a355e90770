SELECT x.* FROM adoption x WHERE (x.id_type, x.account_id) IN (SELECT (id_type, account_id) FROM wanted)
