-- Hourly metrics per datacenter (through the host registry) and level on strictly parsed event time.
WITH items AS (
  SELECT host, level,
         epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
                       THEN try_cast(timesatmp AS TIMESTAMP) END) AS us
  FROM log_items
), placed AS (
  SELECT us - ((us % 3600000000) + 3600000000) % 3600000000 AS start_us, h.datacenter, i.level
  FROM items i LEFT JOIN hosts h ON i.host = h.host
  WHERE us IS NOT NULL
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 3600000000) AS window_end,
       datacenter, level, count(*) AS count, CAST(count(*) AS DOUBLE) * 1000 / 3600000 AS rate
FROM placed
GROUP BY start_us, datacenter, level
