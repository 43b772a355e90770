SELECT DISTINCT product_id, coverage, default_service_list_price_usd,
       coalesce(contains(product_id, 'DN1-HW-APL') OR contains(product_id, 'DN2-HW-APL'), false) AS appliance,
       CAST(CASE WHEN coalesce(contains(product_id, 'DN1-HW-APL') OR contains(product_id, 'DN2-HW-APL'), false)
                  AND upper(trim(coverage)) = 'NOT COVERED'
                 THEN coalesce(default_service_list_price_usd, 0) ELSE 0 END AS DECIMAL(18,2)) AS uncovered_price
FROM assets
