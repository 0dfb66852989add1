WITH stale AS (FROM ${valid_sessions}), fresh AS (FROM ${sessions_with_feed})
SELECT fresh.*,
       CASE WHEN stale.is_active IS NULL THEN 'added'
            WHEN fresh IS DISTINCT FROM stale THEN 'changed'
            ELSE 'kept' END AS change_kind
FROM fresh LEFT JOIN stale USING (user_id, provider_id, login_time)
UNION ALL
SELECT *, 'removed' FROM stale ANTI JOIN fresh USING (user_id, provider_id, login_time)
