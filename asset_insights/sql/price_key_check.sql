SELECT product_sku, count(*) AS rows FROM price_list GROUP BY 1 HAVING count(*) > 1
