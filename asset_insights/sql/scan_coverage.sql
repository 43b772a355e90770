SELECT id_type, account_id, customer_name, coverage, CAST(trunc(item_quantity) AS BIGINT) AS item_quantity,
       asset_list_amount, annual_contract_line_net_usd_amount, contract_line_net_price_usd
FROM assets WHERE (id_type, account_id) IN (SELECT (id_type, account_id) FROM wanted)
