-- Sliding 60 s / 10 s window metrics per host and level on arrival time; every row counts.
WITH placed AS (
  SELECT epoch_us(received) - ((epoch_us(received) % 10000000) + 10000000) % 10000000 - k * 10000000 AS start_us, host, level
  FROM log_items, range(6) AS r(k)
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       host, level, count(*) AS count, CAST(count(*) AS DOUBLE) * 1000 / 60000 AS rate
FROM placed
GROUP BY start_us, host, level
