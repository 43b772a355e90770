, keys AS (
  SELECT 'assets' AS data_source, unnest(['contract_types', 'price_list', 'sspt_eligibility', 'product_banding']) AS mapping,
         unnest([contract_type, product_id, product_id, product_family]) AS key FROM assets
  UNION ALL
  SELECT 'telemetry', unnest(['price_list', 'sspt_eligibility', 'product_banding']),
         unnest([product_id, product_id, product_family]) FROM telemetry
  UNION ALL
  SELECT 'support_cases', unnest(['contract_types', 'price_list', 'product_banding']),
         unnest([contract_type, sr_product_id, ru_bk_product_family_id]) FROM support_cases
), listed AS (
  SELECT 'contract_types' AS mapping, contract_type AS key FROM contract_types
  UNION ALL SELECT 'price_list', product_sku FROM price_list
  UNION ALL SELECT 'sspt_eligibility', product_sku FROM sspt_eligibility
  UNION ALL SELECT 'product_banding', product_family FROM product_banding
)
SELECT data_source, k.mapping, count(*) AS rows, count(l.key) AS mapped_rows,
       count(DISTINCT k.key) FILTER (l.key IS NULL) AS missing_keys
FROM keys k LEFT JOIN listed l ON l.mapping = k.mapping AND l.key = k.key GROUP BY data_source, k.mapping
