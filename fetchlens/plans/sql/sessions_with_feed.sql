-- The valid sessions of the log and the feed together, at the end of the feed's week.
WITH extended AS (FROM ${log_with_feed})
SELECT user_id, provider_id, login_time, next_login_time, account_id, provider_name, is_active,
       (date_sub('minute', login_time, coalesce(next_login_time, TIMESTAMP '2025-04-08')) + 3)
           // 6 / 10 AS session_hours,
       fetch_attempts, successful_fetches
FROM (WITH attempt_events AS (FROM extended) FROM ${login_intervals})
WHERE session_hours > 0 AND successful_fetches >= 1 AND (NOT is_active OR fetch_attempts >= 2)
