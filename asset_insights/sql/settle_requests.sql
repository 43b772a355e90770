, latest AS (
  SELECT request_id, ok, replied_at FROM (SELECT DISTINCT request_id, replied_at, ok FROM acknowledgements)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_at DESC, ok ASC) = 1
)
SELECT p.request_id, CASE WHEN l.ok THEN 'Closed' ELSE 'On Hold' END AS status,
       CASE WHEN l.ok THEN l.replied_at END AS uploaded_time
FROM pending p LEFT JOIN latest l USING (request_id)
