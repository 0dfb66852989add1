SELECT user_id AS uid, account_id AS aid, provider_name AS pn, sessions AS n,
       active_sessions > 0 AS active,
       avg_hours AS avg, p50_hours AS p50, min_hours AS min, max_hours AS max,
       avg_fetch_attempts AS avg_attempts, avg_successful_fetches AS avg_successes, seg
FROM ${session_stats}
LEFT JOIN ${account_segments} USING (account_id)
