-- Each monitor's settings resolved (defaults 60, 10, 1.0) and validated, with the first failing reason.
WITH p AS (
  SELECT monitor,
    CASE WHEN window_duration_sec IS NULL THEN 60
         WHEN regexp_full_match(window_duration_sec, '[+-]?[0-9]+') THEN try_cast(window_duration_sec AS BIGINT) END AS window_s,
    CASE WHEN slide_duration_sec IS NULL THEN 10
         WHEN regexp_full_match(slide_duration_sec, '[+-]?[0-9]+') THEN try_cast(slide_duration_sec AS BIGINT) END AS slide_s,
    CASE WHEN alert_error_rate_thershold IS NULL THEN 1.0::DOUBLE
         WHEN regexp_full_match(trim(alert_error_rate_thershold, E' \t\n\r\f\x0B'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(alert_error_rate_thershold, E' \t\n\r\f\x0B') AS DOUBLE) END AS threshold
  FROM monitors
), r AS (
  SELECT *, CASE
      WHEN window_s IS NULL THEN 'window_unparsable'
      WHEN slide_s IS NULL THEN 'slide_unparsable'
      WHEN threshold IS NULL THEN 'threshold_unparsable'
      WHEN window_s <= 0 THEN 'window_not_positive'
      WHEN slide_s <= 0 THEN 'slide_not_positive'
      WHEN slide_s > window_s THEN 'slide_exceeds_window'
      WHEN window_s % slide_s <> 0 THEN 'window_not_multiple'
    END AS reason
  FROM p
)
SELECT monitor, window_s, slide_s, threshold, reason IS NULL AS valid, reason FROM r
