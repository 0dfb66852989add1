SELECT user_id, account_id, provider_name,
       count(*) AS sessions,
       count(*) FILTER (is_active) AS active_sessions,
       (2 * sum((session_hours * 10)::BIGINT) + sessions) // (2 * sessions) / 10 AS avg_hours,
       min(session_hours) AS min_hours,
       max(session_hours) AS max_hours,
       list_sort(list(session_hours))[(sessions + 1) // 2] AS p50_hours,
       (20 * sum(fetch_attempts) + sessions) // (2 * sessions) / 10 AS avg_fetch_attempts,
       (20 * sum(successful_fetches) + sessions) // (2 * sessions) / 10 AS avg_successful_fetches
FROM ${valid_sessions}
GROUP BY user_id, account_id, provider_name
