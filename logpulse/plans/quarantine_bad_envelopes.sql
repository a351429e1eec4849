-- Captured input records whose envelope cannot be used, with the first failing reason.
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM log_records
), j AS (
  SELECT topic, partition, "offset", value,
         CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS s
  FROM r
), v AS (
  SELECT *, CASE WHEN json_valid(s) THEN s END AS js FROM j
), c AS (
  SELECT topic, partition, "offset",
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'null_value'
      WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'not_json'
      WHEN json_type(js, '$.items') IS NULL OR json_type(js, '$.items') = 'NULL' THEN 'items_missing'
      WHEN json_type(js, '$.items') <> 'ARRAY' THEN 'items_not_array'
      WHEN len(list_filter(json_extract(js, '$.items[*]'), lambda x: x IS NULL OR json_type(x) <> 'OBJECT')) > 0 THEN 'null_item'
    END AS reason
  FROM v
)
SELECT topic, partition, "offset" AS offset, reason FROM c WHERE reason IS NOT NULL
