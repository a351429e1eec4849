-- Windows with metrics records published more than one slide after the window's end.
WITH named AS (
  SELECT out_kafka_topic AS topic, min(monitor) AS monitor FROM monitors GROUP BY 1
), bounds AS (
  SELECT n.topic, n.monitor, CASE WHEN slide_duration_sec IS NULL THEN 10 WHEN regexp_full_match(slide_duration_sec, '[0-9]+') THEN try_cast(slide_duration_sec AS BIGINT) END AS bound_s
  FROM named n JOIN monitors m ON n.monitor = m.monitor
), lags AS (
  SELECT monitor, window_end, bound_s, (epoch_us(timestamp) - epoch_us(window_end)) / 1000000 AS lag_s
  FROM (SELECT DISTINCT topic, partition, "offset", timestamp, window_end FROM windowed_metric_records) r JOIN bounds b ON r.topic = b.topic
  WHERE bound_s > 0 AND window_end IS NOT NULL
)
SELECT monitor, window_end, bound_s, count(*) AS records, count(*) FILTER (WHERE lag_s > bound_s) AS late_records, max(lag_s) AS max_lag_s
FROM lags GROUP BY ALL HAVING late_records > 0
