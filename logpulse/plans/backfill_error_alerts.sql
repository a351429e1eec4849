-- Hosts above 1.0 exact-'ERROR' items per second in a 60 s window sliding every 10 s, on event time.
WITH items AS (
  SELECT host, level,
         epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
                       THEN try_cast(timesatmp AS TIMESTAMP) END) AS us
  FROM log_items
), placed AS (
  SELECT us - ((us % 10000000) + 10000000) % 10000000 - k * 10000000 AS start_us, host, level
  FROM items, range(6) AS r(k)
  WHERE us IS NOT NULL
), counted AS (
  SELECT start_us, host, count(*) FILTER (WHERE level = 'ERROR') AS n FROM placed GROUP BY start_us, host
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       host, CAST(n AS DOUBLE) * 1000 / 60000 AS error_rate
FROM counted
WHERE n >= 1 AND CAST(n AS DOUBLE) * 1000 / 60000 > 1.0
