-- Stretches of time that alerting 60 s / 10 s windows of a datacenter's hosts cover without a gap.
WITH items AS (
  SELECT host, level, timesatmp FROM log_items UNION ALL SELECT host, level, timesatmp FROM incident_items
), errors AS (
  SELECT host, epoch_us(CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_cast(timesatmp AS TIMESTAMP) END) // 10000000 AS slide
  FROM items WHERE level = 'ERROR'
), alerts AS (
  SELECT host, slide - k AS slide FROM errors, range(6) AS r(k) WHERE slide IS NOT NULL GROUP BY ALL HAVING count(*) > 60
), placed AS (
  SELECT datacenter, a.host, slide, max(slide) OVER (PARTITION BY datacenter ORDER BY slide RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM alerts a JOIN hosts h ON a.host = h.host
), opened AS (
  SELECT *, max(CASE WHEN before IS NULL OR slide - before > 6 THEN slide END) OVER (PARTITION BY datacenter ORDER BY slide RANGE UNBOUNDED PRECEDING) AS incident FROM placed
)
SELECT datacenter, make_timestamp(incident * 10000000) AS incident_start, make_timestamp((max(slide) + 6) * 10000000) AS incident_end,
       count(DISTINCT host) AS hosts, min(host) FILTER (WHERE slide = incident) AS first_host
FROM opened GROUP BY datacenter, incident
