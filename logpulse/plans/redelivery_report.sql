-- Captured rows, distinct records and redelivered copies per capture, topic and arrival hour of the first copy.
WITH parts AS (
  SELECT 'log_records' AS capture, topic, partition, "offset", "timestamp" FROM log_records
  UNION ALL SELECT 'metric_records', topic, partition, "offset", "timestamp" FROM metric_records
  UNION ALL SELECT 'alert_records', topic, partition, "offset", "timestamp" FROM alert_records
), per_record AS (
  SELECT capture, topic, partition, "offset", count(*) AS copies, min("timestamp") AS first FROM parts GROUP BY ALL
)
SELECT capture, topic, date_trunc('hour', first) AS hour, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(copies) AS BIGINT) - count(*) AS redelivered
FROM per_record
GROUP BY capture, topic, date_trunc('hour', first)
