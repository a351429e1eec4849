-- Per topic and partition of all captures: offsets held and offsets missing in the held range.
WITH ids AS (
  SELECT topic, partition, "offset" FROM log_records
  UNION ALL SELECT topic, partition, "offset" FROM metric_records
  UNION ALL SELECT topic, partition, "offset" FROM alert_records
)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM ids
GROUP BY topic, partition
