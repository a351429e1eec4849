-- In-service registered hosts with no item in an hour of the archive's arrival span.
WITH span AS (
  SELECT date_trunc('hour', min(received)) AS lo, date_trunc('hour', max(received)) AS hi FROM log_items
), hours AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM span
), active AS (
  SELECT DISTINCT host, date_trunc('hour', received) AS hour FROM log_items WHERE host IS NOT NULL
)
SELECT hours.hour, h.host
FROM hours JOIN hosts h ON h.added <= hours.hour AND (h.retired IS NULL OR h.retired >= hours.hour + INTERVAL 1 HOUR)
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.host = h.host AND a.hour = hours.hour)
