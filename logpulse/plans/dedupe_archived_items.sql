-- Distinct archive rows with their number of copies.
SELECT batch_id, envelope_key, position, timesatmp, host, level, text, received, count(*) AS copies
FROM log_items
GROUP BY ALL
