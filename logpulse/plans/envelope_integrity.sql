-- Per envelope key over distinct rows: items, positions held, batches and completeness.
WITH d AS (SELECT DISTINCT * FROM log_items WHERE envelope_key IS NOT NULL)
SELECT envelope_key, count(*) AS items, count(DISTINCT position) AS positions, max(position) AS max_position,
       count(DISTINCT batch_id) AS batches,
       coalesce(count(DISTINCT position) = max(position) + 1 AND min(position) = 0
                AND count(*) = count(DISTINCT position) AND count(*) <= 9, false) AS complete
FROM d
GROUP BY envelope_key
