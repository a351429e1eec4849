-- Sliding 60 s / 10 s window metrics per host and level on strictly parsed event time.
WITH items AS (
  SELECT host, level,
         epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
                       THEN try_cast(timesatmp AS TIMESTAMP) END) AS us
  FROM log_items
), placed AS (
  SELECT us - ((us % 10000000) + 10000000) % 10000000 - k * 10000000 AS start_us, host, level
  FROM items, range(6) AS r(k)
  WHERE us IS NOT NULL
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       host, level, count(*) AS count, CAST(count(*) AS DOUBLE) * 1000 / 60000 AS rate
FROM placed
GROUP BY start_us, host, level
