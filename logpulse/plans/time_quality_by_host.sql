-- Per host: rows without usable event time, rows late or ahead by more than 60 s, and the largest lead.
WITH items AS (SELECT host, received, CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END AS t FROM log_items)
SELECT host, count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS no_time,
       count(*) FILTER (WHERE epoch_us(received) - epoch_us(t) > 60000000) AS late,
       count(*) FILTER (WHERE epoch_us(t) - epoch_us(received) > 60000000) AS ahead,
       max((epoch_us(t) - epoch_us(received)) / 1000000.0::DOUBLE) AS max_ahead_s
FROM items
GROUP BY host
