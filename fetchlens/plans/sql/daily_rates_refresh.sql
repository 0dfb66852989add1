WITH extended AS (FROM ${log_with_feed})
SELECT coalesce(fresh.account_id, stale.account_id) AS account_id,
       coalesce(fresh.provider_name, stale.provider_name) AS provider_name,
       coalesce(fresh.attempt_date, stale.attempt_date) AS attempt_date,
       coalesce(fresh.initiator, stale.initiator) AS initiator,
       fresh.* EXCLUDE (account_id, provider_name, attempt_date, initiator),
       stale.attempts AS old_attempts,
       CASE WHEN stale.attempts IS NULL THEN 'added'
            WHEN fresh.attempts IS NULL THEN 'removed'
            WHEN fresh IS DISTINCT FROM stale THEN 'changed'
            ELSE 'kept' END AS change_kind
FROM (WITH attempt_events AS (FROM extended) FROM ${daily_outcome_rates}) fresh
FULL JOIN ${daily_outcome_rates} stale
  ON fresh.account_id IS NOT DISTINCT FROM stale.account_id
 AND fresh.provider_name IS NOT DISTINCT FROM stale.provider_name
 AND fresh.attempt_date IS NOT DISTINCT FROM stale.attempt_date
 AND fresh.initiator IS NOT DISTINCT FROM stale.initiator
