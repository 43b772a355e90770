, raw AS (
  SELECT request_id, t AS id_type, unnest(string_split(ids, ',')) AS item,
         generate_subscripts(string_split(ids, ','), 1) AS i
  FROM labelled WHERE is_pending AND t IS NOT NULL AND ids IS NOT NULL
), firsts AS (
  SELECT id_type, split_part(replace(item, ' ', ''), '.', 1) AS account_id, min((request_id, i)) AS f
  FROM raw WHERE split_part(replace(item, ' ', ''), '.', 1) <> '' GROUP BY 1, 2
)
SELECT id_type, string_agg(account_id, ',' ORDER BY f) AS ids, count(*) AS n FROM firsts GROUP BY 1
