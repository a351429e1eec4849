-- Runs of a host's alerting 60 s / 10 s windows with consecutive starts, one row per episode.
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
), runs AS (
  SELECT *, start_us // 10000000 - row_number() OVER (PARTITION BY host ORDER BY start_us) AS run FROM alerts
)
SELECT host, make_timestamp(min(start_us)) AS episode_start, make_timestamp(max(start_us) + 60000000) AS episode_end,
       count(*) AS windows, max(error_rate) AS peak_error_rate
FROM runs
GROUP BY host, run
