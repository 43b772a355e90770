SELECT CAST(coalesce(party_id, 0) AS BIGINT) AS party_id, customer, equipment_type_description, appliance_id,
       inventory, collection_date, imported_by, product_id, product_family, business_entity,
       sub_business_entity,
       CASE WHEN equipment_type IS NULL THEN 0.0
            ELSE TRY_CAST(split_part(trim(equipment_type), '.', 1) AS DOUBLE) END AS equipment_type,
       product_type, serial_number, last_date_of_support, contract_number, contract_status,
       contract_lines_status, updated_date, account_id, id_type, eligible, adjusted_category, snt
FROM telemetry WHERE (id_type, account_id) IN (SELECT (id_type, account_id) FROM wanted)
