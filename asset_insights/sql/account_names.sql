, names AS (
  SELECT account_id, customer_name FROM (
    SELECT account_id, customer_name, count(*) AS n FROM assets
    WHERE id_type = 'CAV' AND customer_name IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY n DESC, customer_name) = 1
)
SELECT w.account_id, coalesce(n.customer_name, '') AS account_name
FROM wanted w LEFT JOIN names n USING (account_id) WHERE w.id_type = 'CAV'
