-- Shared prefix: current requests, the pending queue, both account bridges.
WITH cur AS (
  SELECT * FROM requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY modified DESC) = 1
), pending AS (
  SELECT * FROM cur
  WHERE date_created > TIMESTAMP '2021-08-01 00:00:00' AND oa_url IS NULL
    AND status IN ('Validated', 'QA Approved', 'Review required')
    AND (campaign_name IS NULL OR campaign_name <> 'SAVM')
), labelled AS (
  SELECT request_id,
         CASE id_type WHEN 'SAV ID' THEN 'SAV' WHEN 'GU ID' THEN 'GU' WHEN 'CAV ID' THEN 'CAV'
                      WHEN 'CR Party ID' THEN 'CR' END AS t,
         CASE id_type WHEN 'SAV ID' THEN sav_id WHEN 'GU ID' THEN gu_id WHEN 'CAV ID' THEN cav_id
                      WHEN 'CR Party ID' THEN cr_party_id END AS ids,
         request_id IN (SELECT request_id FROM pending) AS is_pending
  FROM cur
), items AS (
  SELECT request_id, t AS id_type, split_part(replace(item, ' ', ''), '.', 1) AS account_id, is_pending
  FROM labelled, unnest(string_split(ids, ',')) AS u(item)
  WHERE t IS NOT NULL AND ids IS NOT NULL
), bridge AS (
  SELECT DISTINCT request_id, request_id * 4 AS report_key, id_type, account_id
  FROM items WHERE account_id <> ''
), pbridge AS (
  SELECT DISTINCT request_id, request_id * 4 AS report_key, id_type, account_id
  FROM items WHERE account_id <> '' AND is_pending
), req AS (
  SELECT DISTINCT request_id FROM requests
), wanted AS (
  SELECT DISTINCT id_type, account_id FROM pbridge
)
