-- Hosts above 1.0 exact-'ERROR' rows per second in a 60 s window sliding every 10 s, on arrival time.
WITH placed AS (
  SELECT epoch_us(received) - ((epoch_us(received) % 10000000) + 10000000) % 10000000 - k * 10000000 AS start_us, host, level
  FROM log_items, range(6) AS r(k)
), counted AS (
  SELECT start_us, host, count(*) FILTER (WHERE level = 'ERROR') AS n FROM placed GROUP BY start_us, host
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       host, CAST(n AS DOUBLE) * 1000 / 60000 AS error_rate
FROM counted
WHERE n >= 1 AND CAST(n AS DOUBLE) * 1000 / 60000 > 1.0
