-- One activity row per host value over the whole archive.
SELECT host, count(*) AS rows, count(*) FILTER (WHERE level = 'ERROR') AS errors,
       min(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) AS first_event, max(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) AS last_event,
       min(received) AS first_received, max(received) AS last_received, count(DISTINCT level) AS levels
FROM log_items
GROUP BY host
