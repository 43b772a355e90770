, rows_ AS (
  SELECT b.request_id, a.*, p.*
  FROM bridge b JOIN assets a ON a.id_type = b.id_type AND a.account_id = b.account_id
  LEFT JOIN price_list p ON p.product_sku = a.product_id
), priced AS (
  SELECT request_id,
         coalesce(eligible = 'Y' AND upper(trim(coverage)) = 'COVERED' AND adjusted_category IN ('High', 'Mid')
                  AND convertsto IS NOT NULL
                  AND sntc_sspt_offer_flag IN ('Combined Services', 'Partner Support', 'Smartnet Total Care',
                                               'SP Base', 'TELEPRESENCE CUSTOMERS'), false) AS cand,
         CASE
           WHEN contract_type IN ('PSRT', 'PSUT', 'LSNT') THEN coalesce(sssnt, 0)
           WHEN contract_type = 'PSUP' THEN coalesce(sssnp, sssnt, 0)
           WHEN contract_type = 'SNCO' THEN coalesce(ssnco, sssnt, 0)
           WHEN contract_type = 'SNC' THEN coalesce(sssnc, 0)
           WHEN sntc_sspt_offer_flag = 'TELEPRESENCE CUSTOMERS' AND contract_type = 'ECDO' THEN coalesce(sscs, 0)
           WHEN sntc_sspt_offer_flag = 'TELEPRESENCE CUSTOMERS' AND contract_type = 'ECDN' THEN coalesce(sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SPCS' THEN coalesce(sscs, sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SBAR1' THEN coalesce(sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SPC4P' THEN coalesce(ssc4p, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SPC2P' THEN coalesce(ssc2p, sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SPAR4' THEN coalesce(sss2p, sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SPAR3' THEN coalesce(sssnp, sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SPAR2' THEN coalesce(sssne, sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'SP Base' AND contract_type = 'SPAR1' THEN coalesce(sssnt, 0)
           WHEN sntc_sspt_offer_flag = 'Combined Services' THEN
             CASE WHEN uplift IS NULL THEN 0 ELSE coalesce(round_even(multiplier * CASE service_level
               WHEN '24x7x2' THEN sss2p WHEN '24x7x2OS' THEN ssc2p WHEN '24x7x4' THEN sssnp
               WHEN '24x7x4OS' THEN ssc4p WHEN '8x5x4' THEN sssne WHEN '8x5x4OS' THEN ssc4s
               WHEN 'NBD' THEN sssnt WHEN '8x5xNDBOS' THEN sscs WHEN 'DR 24x7x4OS' THEN ssdr7
               WHEN 'DR 8x5xNDBOS' THEN ssdr5 WHEN 'SNTC NO RMA' THEN sssw END, 2), 0) END
           WHEN contract_type = 'ECMU' THEN coalesce(ecmus, 0)
           WHEN contract_type = 'SW' THEN coalesce(sssnt, sssw, 0)
           WHEN contract_type IN ('3SNT', '5SNT', 'SNT') THEN coalesce(sssnt, 0)
           WHEN contract_type = 'SNTP' THEN coalesce(sssnp, sssnt, 0)
           WHEN contract_type IN ('3SNTP', '5SNTP') THEN coalesce(sssnp, 0)
           WHEN contract_type = 'SNTE' THEN coalesce(sssne, sssnt, 0)
           WHEN contract_type = 'S2P' THEN coalesce(sss2p, sssnt, 0)
           WHEN contract_type = 'UCSD7' THEN coalesce(ssdr7, sssnt, 0)
           WHEN contract_type = 'UCSD5' THEN coalesce(ssdr5, sssnt, 0)
           WHEN contract_type = 'CS' THEN coalesce(sscs, sssnt, 0)
           WHEN contract_type IN ('3C4P', 'C4P', 'C4S') THEN coalesce(ssc4p, sssnt, 0)
           WHEN contract_type = 'C2P' THEN coalesce(ssc2p, sssnt, 0)
           ELSE 0 END - annualized_extended_contract_line_list_usd_amount AS gap
  FROM rows_
), agg AS (
  SELECT request_id, sum(gap) FILTER (WHERE cand AND gap >= 0) AS g FROM priced GROUP BY 1
)
SELECT r.request_id, r.request_id * 4 AS report_key,
       CASE WHEN agg.request_id IS NULL THEN NULL
            ELSE CAST(round_even(coalesce(g, 0), 1) AS DECIMAL(38,1)) END AS upgrade_opportunity
FROM req r LEFT JOIN agg USING (request_id)
