SELECT DISTINCT product_id, contract_type, annualized_extended_contract_line_list_usd_amount,
       product_id IS NOT NULL AND (contract_type IS NULL OR contract_type NOT IN ('L1NB3','L1NB5','L1NBD',
         'L1SWT','L24H3','L24H5','L24HR','L2NB3','L2NB5','L2NBD','L2SWT')) AS eligible,
       CAST(CASE WHEN product_id IS NOT NULL AND (contract_type IS NULL OR contract_type NOT IN ('L1NB3','L1NB5',
         'L1NBD','L1SWT','L24H3','L24H5','L24HR','L2NB3','L2NB5','L2NBD','L2SWT'))
         THEN coalesce(annualized_extended_contract_line_list_usd_amount, 0) ELSE 0 END AS DECIMAL(18,2))
         AS eligible_amount
FROM assets
