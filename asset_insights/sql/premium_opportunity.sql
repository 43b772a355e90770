, rows_ AS (
  SELECT b.request_id, a.*, CAST(p.l2nbd + p.l2swt AS DECIMAL(19,2)) AS premium
  FROM bridge b JOIN assets a ON a.id_type = b.id_type AND a.account_id = b.account_id
  LEFT JOIN price_list p ON p.product_sku = a.product_id
), agg AS (
  SELECT request_id,
         sum(premium) FILTER (WHERE c) AS ps, sum(annualized_extended_contract_line_list_usd_amount) FILTER (WHERE c) AS cs
  FROM (SELECT *, coalesce(upper(trim(coverage)) = 'COVERED' AND product_id IS NOT NULL
          AND (contract_type IS NULL OR contract_type NOT IN ('L1NB3','L1NB5','L1NBD','L1SWT','L24H3','L24H5',
               'L24HR','L2NB3','L2NB5','L2NBD','L2SWT'))
          AND adjusted_category IN ('High', 'Mid')
          AND premium - annualized_extended_contract_line_list_usd_amount >= 0, false) AS c FROM rows_)
  GROUP BY 1
)
SELECT r.request_id, r.request_id * 4 AS report_key,
       CASE WHEN agg.request_id IS NULL THEN NULL
            ELSE CAST(round_even(coalesce(ps, 0) - coalesce(cs, 0), 1) AS DECIMAL(38,1)) END AS premium_opportunity
FROM req r LEFT JOIN agg USING (request_id)
