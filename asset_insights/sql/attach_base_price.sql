SELECT a.*, p.snt FROM assets a LEFT JOIN price_list p ON p.product_sku = a.product_id
