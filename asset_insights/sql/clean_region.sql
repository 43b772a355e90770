SELECT DISTINCT lvl1, split_part(replace(lvl1, '_', ''), '-', 1) AS region FROM requests WHERE lvl1 IS NOT NULL
