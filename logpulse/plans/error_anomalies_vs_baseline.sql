-- Host minutes whose ERROR count exceeds the host's mean + 3 sample standard deviations over the whole minute span (zeros included), with at least 5 errors.
WITH items AS (SELECT host, level, CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END AS t FROM log_items),
timed AS (SELECT * FROM items WHERE t IS NOT NULL),
span AS (SELECT date_trunc('minute', min(t)) AS lo, date_trunc('minute', max(t)) AS hi FROM timed),
minutes AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM span),
hosts_e AS (SELECT DISTINCT host FROM timed WHERE level = 'ERROR'),
counts AS (SELECT host, date_trunc('minute', t) AS minute, count(*) AS errors FROM timed WHERE level = 'ERROR' GROUP BY ALL),
grid AS (
  SELECT h.host, m.minute, coalesce(c.errors, 0) AS errors
  FROM hosts_e h CROSS JOIN minutes m LEFT JOIN counts c ON c.host IS NOT DISTINCT FROM h.host AND c.minute = m.minute
),
stats AS (SELECT host, avg(errors) AS mean, stddev_samp(errors) AS stddev FROM grid GROUP BY host)
SELECT g.host, g.minute, g.errors, s.mean, s.stddev
FROM grid g JOIN stats s ON g.host IS NOT DISTINCT FROM s.host
WHERE g.errors > s.mean + 3 * s.stddev AND g.errors >= 5
