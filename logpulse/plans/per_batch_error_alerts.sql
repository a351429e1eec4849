-- Hosts whose exact-'ERROR' rows in one ingest batch exceed 1.0 per second.
WITH counted AS (
  SELECT batch_id, host, count(*) FILTER (WHERE level = 'ERROR') AS n FROM log_items GROUP BY batch_id, host
)
SELECT batch_id, host, CAST(n AS DOUBLE) * 1000 / 60000 AS error_rate
FROM counted
WHERE n >= 1 AND CAST(n AS DOUBLE) * 1000 / 60000 > 1.0
