-- Usable event times and their wire form cut to milliseconds.
WITH items AS (SELECT timesatmp, CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END AS ts FROM log_items)
SELECT timesatmp, ts, regexp_replace(substr(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), 1, 23), '0{1,2}$', '') AS wire
FROM items
WHERE ts IS NOT NULL
