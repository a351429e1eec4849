-- Every level spelling with volume, distinct hosts, and its proper level after trimming and upper-casing.
SELECT level, count(*) AS rows, count(DISTINCT host) AS hosts,
       coalesce(level IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR'), false) AS standard,
       CASE WHEN upper(trim(level)) IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR') THEN upper(trim(level)) END AS normalized
FROM log_items
GROUP BY level
