, seen AS (
  SELECT b.request_id, t.* FROM bridge b JOIN telemetry t USING (id_type, account_id)
), devices AS (
  SELECT request_id, serial_number, max(product_family) AS product_family, max(last_date_of_support) AS ends,
         max(contract_number) AS contract_number
  FROM seen s
  WHERE collection_date = (SELECT max(collection_date) FROM seen m WHERE m.request_id = s.request_id AND m.serial_number = s.serial_number)
  GROUP BY request_id, serial_number
)
SELECT request_id, 4 * request_id AS report_key, product_family, year(ends) AS support_end_year, count(*) AS devices,
       count(*) FILTER (contract_number IS NULL) AS without_contract
FROM devices GROUP BY ALL
