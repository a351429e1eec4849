-- The three hosts with the most exact-'ERROR' items per 60 s / 10 s window; ties by host bytes, null host last.
WITH items AS (
  SELECT host, level, epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) AS us FROM log_items
), placed AS (
  SELECT us - ((us % 10000000) + 10000000) % 10000000 - k * 10000000 AS start_us, host, level
  FROM items, range(6) AS r(k) WHERE us IS NOT NULL
), counted AS (
  SELECT start_us, host, count(*) FILTER (WHERE level = 'ERROR') AS errors FROM placed GROUP BY start_us, host
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_us ORDER BY errors DESC, CAST(host AS BLOB) ASC NULLS LAST) AS rank
  FROM counted WHERE errors >= 1
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, host, errors
FROM ranked WHERE rank <= 3
