SELECT DISTINCT last_date_of_support, coalesce(strftime(last_date_of_support, '%Y-%m-%d'), '3500-01-01') AS published
FROM telemetry
