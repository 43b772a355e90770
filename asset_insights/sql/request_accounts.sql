SELECT request_id, report_key, id_type, account_id FROM bridge
