SELECT r.request_id, r.request_id * 4 AS report_key,
       CAST(coalesce(sum(a.default_service_list_price_usd), 0) AS DECIMAL(38,2)) AS default_service_total
FROM req r LEFT JOIN bridge b USING (request_id)
LEFT JOIN assets a ON a.id_type = b.id_type AND a.account_id = b.account_id
GROUP BY r.request_id
