SELECT request_id * 4 AS report_key, request_id, CAST(date_created AS DATE) AS date_created, modified,
       assigned_da, campaign_name, customer_name, id_type, coalesce(sav_id, '0') AS sav_id, gu_id, cav_id,
       substring(cr_party_id, 1, 499) AS cr_party_id, substring(cr_party_name, 1, 499) AS cr_party_name,
       lvl1, lvl2, substring(contract_id, 1, 499) AS contract_id,
       substring(inventory_name, 1, 499) AS inventory_name, substring(appliance_id, 1, 499) AS appliance_id,
       poc_after_completion_of_analysis, status, op_status, da_assigned_date, op_complete_date, uploaded_time,
       oa_package_type, oa_url, rejected_reason, arrival_date, comments
FROM pending
