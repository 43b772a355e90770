SELECT * FROM assets
WHERE eligible = 'Y' AND upper(trim(coverage)) = 'COVERED' AND adjusted_category IN ('High', 'Mid')
  AND convertsto IS NOT NULL
  AND sntc_sspt_offer_flag IN ('Combined Services', 'Partner Support', 'Smartnet Total Care', 'SP Base',
                               'TELEPRESENCE CUSTOMERS')
