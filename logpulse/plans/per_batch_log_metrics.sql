-- Each ingest batch counted alone per host and level; rate over the 60 000 ms batch length.
SELECT batch_id, host, level, count(*) AS count, CAST(count(*) AS DOUBLE) * 1000 / 60000 AS rate
FROM log_items
GROUP BY batch_id, host, level
