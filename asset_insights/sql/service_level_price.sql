SELECT DISTINCT a.product_id, a.service_level, a.uplift, a.multiplier,
       CAST(CASE WHEN a.uplift IS NULL THEN 0 ELSE coalesce(round_even(a.multiplier * CASE a.service_level
               WHEN '24x7x2' THEN p.sss2p WHEN '24x7x2OS' THEN p.ssc2p WHEN '24x7x4' THEN p.sssnp
               WHEN '24x7x4OS' THEN p.ssc4p WHEN '8x5x4' THEN p.sssne WHEN '8x5x4OS' THEN p.ssc4s
               WHEN 'NBD' THEN p.sssnt WHEN '8x5xNDBOS' THEN p.sscs WHEN 'DR 24x7x4OS' THEN p.ssdr7
               WHEN 'DR 8x5xNDBOS' THEN p.ssdr5 WHEN 'SNTC NO RMA' THEN p.sssw END, 2), 0) END
            AS DECIMAL(38,2)) AS price
FROM assets a LEFT JOIN price_list p ON p.product_sku = a.product_id
