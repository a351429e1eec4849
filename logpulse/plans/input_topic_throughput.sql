-- Per input topic and arrival minute: records, value bytes, items of good envelopes, bad records.
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, "timestamp", value FROM log_records
), j AS (
  SELECT topic, "timestamp", value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 AND json_valid(decode(value)) THEN decode(value) END AS s FROM r
), g AS (
  SELECT topic, "timestamp", value,
         coalesce(s IS NOT NULL AND json_type(s) = 'OBJECT' AND json_type(s, '$.items') = 'ARRAY'
           AND len(list_filter(json_extract(s, '$.items[*]'), lambda x: x IS NULL OR json_type(x) <> 'OBJECT')) = 0, false) AS good,
         s
  FROM j
)
SELECT topic, date_trunc('minute', "timestamp") AS minute, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       CAST(coalesce(sum(CASE WHEN good THEN json_array_length(s, '$.items') ELSE 0 END), 0) AS BIGINT) AS items,
       count(*) FILTER (WHERE NOT good) AS bad_records
FROM g
GROUP BY topic, date_trunc('minute', "timestamp")
