-- Per threshold and host: alerting 60 s / 10 s windows, their runs, and the seconds they cover.
WITH items AS (
  SELECT host, level, timesatmp FROM log_items UNION ALL SELECT host, level, timesatmp FROM incident_items
), errors AS (
  SELECT host, epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) // 10000000 AS slide
  FROM items WHERE level = 'ERROR'
), windows AS (
  SELECT host, slide - k AS slide, count(*) AS n FROM errors, range(6) AS r(k) WHERE slide IS NOT NULL GROUP BY ALL
), alerts AS (
  SELECT threshold, host, slide FROM windows, (VALUES (0.25::DOUBLE), (0.5), (1.0), (2.0), (5.0)) AS v(threshold)
  WHERE CAST(n AS DOUBLE) * 1000 / 60000 > threshold
), covered AS (
  SELECT threshold, host, count(DISTINCT slide + k) * 10 AS alerting_s FROM alerts, range(6) AS r(k) GROUP BY ALL
), runs AS (
  SELECT threshold, host, slide - row_number() OVER (PARTITION BY threshold, host ORDER BY slide) AS run FROM alerts
), counted AS (
  SELECT threshold, host, count(*) AS alerts, count(DISTINCT run) AS episodes FROM runs GROUP BY ALL
)
SELECT n.threshold, n.host, alerts, episodes, alerting_s
FROM counted n JOIN covered c ON n.threshold = c.threshold AND n.host IS NOT DISTINCT FROM c.host
