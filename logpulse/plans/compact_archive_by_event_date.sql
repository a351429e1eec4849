-- Distinct archive rows with the UTC date of their event time.
SELECT DISTINCT batch_id, envelope_key, position, timesatmp, host, level, text, received,
       CAST(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END AS DATE) AS event_date
FROM log_items
