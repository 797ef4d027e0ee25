-- Deployment settings parsed into typed window parameters, with the first failing check.
WITH parsed AS (
  SELECT
    setting_id,
    CASE WHEN regexp_full_match(window_duration, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(window_duration) AS BIGINT) END AS size,
    slide_interval IS NULL AS slide_unset,
    CASE WHEN regexp_full_match(slide_interval, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(slide_interval) AS BIGINT) END AS slide_raw,
    CASE WHEN regexp_full_match(allowed_lateness, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(allowed_lateness) AS BIGINT) END AS lateness,
    upper(empty_window_strategy) AS strategy,
    group_ttl_seconds IS NULL OR group_ttl_seconds = '' AS ttl_unset,
    CASE WHEN regexp_full_match(group_ttl_seconds, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(group_ttl_seconds) AS BIGINT) END AS ttl,
    start_time IS NULL AS start_unset,
    CASE WHEN regexp_full_match(start_time, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(start_time) AS BIGINT) END AS start_v,
    lower(policy_enabled) = 'true' AS policy
  FROM processor_settings
), checked AS (
  SELECT *,
    CASE WHEN slide_unset THEN size ELSE slide_raw END AS slide,
    CASE
      WHEN size IS NULL OR size <= 0 THEN 'bad_duration'
      WHEN (CASE WHEN slide_unset THEN size ELSE slide_raw END) IS NULL
        OR (CASE WHEN slide_unset THEN size ELSE slide_raw END) <= 0
        OR (CASE WHEN slide_unset THEN size ELSE slide_raw END) > size THEN 'bad_slide'
      WHEN lateness IS NULL OR lateness < 0 THEN 'bad_lateness'
      WHEN strategy IS NULL OR strategy NOT IN ('SKIP', 'ZERO_FILL') THEN 'bad_strategy'
      WHEN NOT ttl_unset AND ttl IS NULL THEN 'bad_ttl'
      WHEN NOT start_unset AND (start_v IS NULL OR start_v <= 0) THEN 'bad_start'
    END AS reason
  FROM parsed
)
SELECT
  setting_id,
  reason,
  CASE WHEN reason IS NULL THEN size END AS size,
  CASE WHEN reason IS NULL THEN slide END AS slide,
  CASE WHEN reason IS NULL THEN lateness END AS lateness,
  CASE WHEN reason IS NULL THEN strategy END AS strategy,
  CASE WHEN reason IS NULL AND NOT ttl_unset THEN ttl END AS ttl,
  CASE WHEN reason IS NULL THEN start_v END AS start_time,
  CASE WHEN reason IS NULL THEN coalesce(policy, false) END AS policy
FROM checked
