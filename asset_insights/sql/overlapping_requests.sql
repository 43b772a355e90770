, named AS (
  SELECT DISTINCT request_id, id_type, account_id FROM pbridge SEMI JOIN assets USING (id_type, account_id)
), pairs AS (
  SELECT a.request_id, b.request_id AS other_request_id, a.id_type, a.account_id
  FROM named a JOIN named b ON a.id_type = b.id_type AND a.account_id = b.account_id AND a.request_id < b.request_id
)
SELECT p.request_id, p.other_request_id, count(DISTINCT (p.id_type, p.account_id)) AS shared_accounts, count(*) AS shared_lines,
       sum(coalesce(a.asset_list_amount, 0)) AS shared_list_amount,
       count(DISTINCT (p.id_type, p.account_id)) IN (
         (SELECT count(*) FROM named n WHERE n.request_id = p.request_id),
         (SELECT count(*) FROM named n WHERE n.request_id = p.other_request_id)) AS contained
FROM pairs p JOIN assets a USING (id_type, account_id) GROUP BY p.request_id, p.other_request_id
