SELECT DISTINCT ldos,
       CASE WHEN ldos IS NULL OR trim(ldos) IN ('', 'nan', 'NaT', 'None') THEN TIMESTAMP '2100-01-01 00:00:00'
            WHEN regexp_full_match(trim(ldos), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(trim(ldos), '%m/%d/%Y %H:%M')
            WHEN regexp_full_match(trim(ldos), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(trim(ldos), '%Y-%m-%d') END AS support_end
FROM assets
