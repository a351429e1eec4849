-- Backfilled 60 s / 10 s metrics as metrics-topic records: JSON key {host, level} and JSON value {count, rate}.
-- Keys and values state parsed JSON; DuckDB writes doubles in another text form than the JVM does.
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
  SELECT start_us, host, level, count(*) AS n FROM placed GROUP BY start_us, host, level
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       encode(CAST(json_object('host', host, 'level', level) AS VARCHAR)) AS key,
       encode(CAST(json_object('count', n, 'rate', CAST(n AS DOUBLE) * 1000 / 60000) AS VARCHAR)) AS value
FROM counted
