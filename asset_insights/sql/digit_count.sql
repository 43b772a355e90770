SELECT DISTINCT asset_list_amount,
       CAST(length(CAST(CAST(round_even(asset_list_amount, 0) AS DECIMAL(38,0)) AS VARCHAR)) AS INTEGER) AS digits
FROM assets WHERE asset_list_amount IS NOT NULL
