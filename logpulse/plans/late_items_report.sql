-- Items the event-time stream drops as late, per window, host and level.
WITH items AS (
  SELECT batch_id, host, level, epoch_us(received) AS rus, epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) AS us FROM log_items
), kept AS (
  SELECT * FROM items WHERE us IS NOT NULL AND us - rus <= 300000000
), b AS (
  SELECT batch_id, max(us) AS mx FROM kept GROUP BY batch_id
), wm AS (
  SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS wm FROM b
), fin AS (
  SELECT max(mx) - 10000000 AS fw FROM b
), placed AS (
  SELECT k.host, k.level, k.us - ((k.us % 10000000) + 10000000) % 10000000 - j * 10000000 AS start_us, wm.wm
  FROM kept k JOIN wm USING (batch_id), range(6) AS r(j)
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       host, level, count(*) AS dropped
FROM placed
WHERE start_us + 60000000 <= wm
GROUP BY start_us, host, level
