-- One row per item of each good captured input envelope, with its event time parsed strictly.
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM log_records
), j AS (
  SELECT topic, partition, "offset", s FROM (SELECT topic, partition, "offset", decode(value) AS d FROM r WHERE value IS NOT NULL AND octet_length(value) > 0), LATERAL (SELECT CASE WHEN json_valid(d) THEN d END AS s)
), good AS (
  SELECT topic, partition, "offset", s FROM j
  WHERE s IS NOT NULL AND json_type(s) = 'OBJECT' AND json_type(s, '$.items') = 'ARRAY'
    AND len(list_filter(json_extract(s, '$.items[*]'), lambda x: x IS NULL OR json_type(x) <> 'OBJECT')) = 0
), items AS (
  SELECT topic, partition, "offset", unnest(range(CAST(json_array_length(s, '$.items') AS BIGINT))) AS position,
         json_extract(s, '$.items') AS arr
  FROM good
), f AS (
  SELECT topic, partition, "offset", position, json_extract(arr, '$[' || position || ']') AS it FROM items
), v AS (
  SELECT topic, partition, "offset", CAST(position AS INTEGER) AS position,
         CASE WHEN json_type(it, '$.timesatmp') IN ('NULL') THEN NULL ELSE json_extract_string(it, '$.timesatmp') END AS timesatmp,
         CASE WHEN json_type(it, '$.host') IN ('NULL') THEN NULL ELSE json_extract_string(it, '$.host') END AS host,
         CASE WHEN json_type(it, '$.level') IN ('NULL') THEN NULL ELSE json_extract_string(it, '$.level') END AS level,
         CASE WHEN json_type(it, '$.text') IN ('NULL') THEN NULL ELSE json_extract_string(it, '$.text') END AS text
  FROM f
)
SELECT topic, partition, "offset" AS offset, position,
       CASE WHEN regexp_full_match(timesatmp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
            THEN try_cast(timesatmp AS TIMESTAMP) END AS ts,
       timesatmp, host, level, text
FROM v
