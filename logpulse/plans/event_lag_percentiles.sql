-- Per arrival hour: nearest-rank lag percentiles, max lag, rows late by over 10 s, rows ahead.
WITH l AS (
  SELECT date_trunc('hour', received) AS hour, epoch_us(received) - epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) AS lag_us
  FROM log_items WHERE CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END IS NOT NULL
), r AS (
  SELECT hour, lag_us, row_number() OVER (PARTITION BY hour ORDER BY lag_us) AS rn, count(*) OVER (PARTITION BY hour) AS n FROM l
)
SELECT hour, any_value(n) AS rows,
       max(lag_us) FILTER (WHERE rn = (n * 50 + 99) // 100) / 1000000.0::DOUBLE AS p50_lag_s,
       max(lag_us) FILTER (WHERE rn = (n * 90 + 99) // 100) / 1000000.0::DOUBLE AS p90_lag_s,
       max(lag_us) FILTER (WHERE rn = (n * 99 + 99) // 100) / 1000000.0::DOUBLE AS p99_lag_s,
       max(lag_us) / 1000000.0::DOUBLE AS max_lag_s,
       count(*) FILTER (WHERE lag_us > 10000000) AS late_rows,
       count(*) FILTER (WHERE lag_us < 0) AS ahead_rows
FROM r
GROUP BY hour
