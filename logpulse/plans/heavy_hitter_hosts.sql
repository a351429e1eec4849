-- Per event-time hour, hosts with at least 5% of the hour's exact-'ERROR' items, with exact counts.
WITH e AS (SELECT host, date_trunc('hour', CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) AS hour FROM log_items WHERE level = 'ERROR' AND CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END IS NOT NULL),
c AS (SELECT hour, host, count(*) AS errors_estimate FROM e GROUP BY hour, host),
t AS (SELECT hour, sum(errors_estimate) AS total FROM c GROUP BY hour)
SELECT c.hour, c.host, c.errors_estimate FROM c JOIN t USING (hour) WHERE c.errors_estimate >= 0.05 * t.total
