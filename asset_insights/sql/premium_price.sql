SELECT product_sku, CAST(l2nbd + l2swt AS DECIMAL(19,2)) AS premium FROM price_list
