SELECT DISTINCT CAST(modified AS DATE) AS day,
       CAST(CAST(modified AS DATE) - CASE WHEN dayofweek(modified) IN (1, 2) THEN 4 ELSE 1 END AS DATE) AS cutoff
FROM intake_rows WHERE modified IS NOT NULL
