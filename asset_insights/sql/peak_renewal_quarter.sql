, q AS (
  SELECT b.request_id, a.contract_line_end_quarter AS quarter,
         sum(coalesce(a.annual_extended_contract_line_list_usd_amount, 0)) AS v
  FROM bridge b JOIN assets a ON a.id_type = b.id_type AND a.account_id = b.account_id
  WHERE a.contract_line_end_quarter IS NOT NULL
  GROUP BY 1, 2
), best AS (
  SELECT request_id, quarter, v FROM q
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY v DESC, quarter ASC) = 1
)
SELECT r.request_id, r.request_id * 4 AS report_key, CAST(best.quarter AS INTEGER) AS peak_quarter,
       CAST(best.v AS DECIMAL(38,2)) AS peak_value
FROM req r LEFT JOIN best USING (request_id)
