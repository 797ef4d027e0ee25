-- Every policy rule with its first failing check and whether it binds the default publisher.
SELECT
  rule_id,
  reason IS NULL AS valid,
  reason,
  coalesce(enabled AND source_id = 'data-processor' AND sink_id = 'kafka' AND action = 'write', false) AS applies
FROM (
  SELECT *,
    CASE
      WHEN effect IS NULL OR effect NOT IN ('deny', 'drop', 'hash', 'redact') THEN 'unknown_effect'
      WHEN scope IS NULL OR scope NOT IN ('tag', 'metric') THEN 'unknown_scope'
      WHEN field IS NULL OR field = '' THEN 'missing_field'
      WHEN effect = 'deny' AND (scope <> 'tag' OR match_value IS NULL) THEN 'bad_deny'
      WHEN effect = 'hash' AND scope = 'metric' THEN 'hash_on_metric'
    END AS reason
  FROM policy_rules
)
