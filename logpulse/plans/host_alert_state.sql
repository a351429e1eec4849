-- One alert-state row per host that alerts in some 60 s / 10 s window.
WITH items AS (
  SELECT host, level, epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) AS us FROM log_items
), placed AS (
  SELECT us - ((us % 10000000) + 10000000) % 10000000 - k * 10000000 AS start_us, host, level
  FROM items, range(6) AS r(k) WHERE us IS NOT NULL
), counted AS (
  SELECT start_us, host, count(*) FILTER (WHERE level = 'ERROR') AS n FROM placed GROUP BY start_us, host
), alerts AS (
  SELECT start_us, host, n, CAST(n AS DOUBLE) * 1000 / 60000 AS error_rate FROM counted
  WHERE n >= 1 AND CAST(n AS DOUBLE) * 1000 / 60000 > 1.0
)
SELECT host, make_timestamp(min(start_us) + 60000000) AS first_window_end, make_timestamp(max(start_us) + 60000000) AS last_window_end,
       count(*) AS alert_windows, max(error_rate) AS peak_error_rate, arg_max(error_rate, start_us) AS last_error_rate
FROM alerts
GROUP BY host
