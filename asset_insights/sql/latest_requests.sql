SELECT * FROM cur WHERE status IN ('Validated', 'QA Approved', 'Review required')
ORDER BY date_created DESC NULLS LAST, request_id LIMIT 1000
