, cand AS (
  SELECT b.request_id, a.annualized_extended_contract_line_list_usd_amount AS cur, a.success_tracks_pricing_l2 AS l2
  FROM bridge b JOIN assets a ON a.id_type = b.id_type AND a.account_id = b.account_id
  WHERE a.success_tracks_pricing_l2 - a.annualized_extended_contract_line_list_usd_amount > 0
    AND a.adjusted_category IN ('High', 'Mid') AND upper(trim(a.coverage)) = 'COVERED'
    AND a.product_id IS NOT NULL
    AND (a.contract_type IS NULL OR a.contract_type NOT IN ('L1NB3','L1NB5','L1NBD','L1SWT','L24H3',
         'L24H5','L24HR','L2NB3','L2NB5','L2NBD','L2SWT'))
    AND (a.success_track_yorn IS NULL OR a.success_track_yorn <> 'N')
), v AS (
  SELECT request_id, CAST(round_even(sum(cur), 0) AS DECIMAL(38,0)) AS value FROM cand GROUP BY 1
)
SELECT request_id, request_id * 4 AS report_key, value AS premium_current_value,
       CAST(length(CAST(value AS VARCHAR)) AS INTEGER) AS digits
FROM v
