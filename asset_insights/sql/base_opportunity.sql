, parsed AS (
  SELECT b.request_id, a.*, p.snt,
         CASE WHEN a.ldos IS NULL OR trim(a.ldos) IN ('', 'nan', 'NaT', 'None') THEN TIMESTAMP '2100-01-01 00:00:00'
              WHEN regexp_full_match(trim(a.ldos), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                THEN try_strptime(trim(a.ldos), '%m/%d/%Y %H:%M')
              WHEN regexp_full_match(trim(a.ldos), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(a.ldos), '%Y-%m-%d') END AS support_end
  FROM bridge b JOIN assets a ON a.id_type = b.id_type AND a.account_id = b.account_id
  LEFT JOIN price_list p ON p.product_sku = a.product_id
), kept AS (
  SELECT request_id, sum(coalesce(snt, 0)) AS s FROM parsed
  WHERE upper(trim(coverage)) = 'NOT COVERED'
    AND (product_type IS NULL OR product_type NOT IN ('APPLIANCE', 'CABLE', 'APPSWIND', 'POWER', 'DOC'))
    AND support_end >= TIMESTAMP '2025-07-01 00:00:00'
  GROUP BY 1
)
SELECT r.request_id, r.request_id * 4 AS report_key, CAST(kept.s / 1000 AS DECIMAL(38,6)) AS base_opportunity
FROM req r LEFT JOIN kept USING (request_id)
