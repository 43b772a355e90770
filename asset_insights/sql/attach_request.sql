SELECT b.request_id, b.report_key, a.*
FROM pbridge b JOIN assets a ON a.id_type = b.id_type AND a.account_id = b.account_id
