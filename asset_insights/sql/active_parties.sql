SELECT DISTINCT CAST(coalesce(x.party_id, 0) AS BIGINT) AS party_id FROM telemetry x
WHERE (x.id_type, x.account_id) IN (SELECT (id_type, account_id) FROM wanted)
