SELECT user_id, provider_id, login_time, next_login_time, account_id, provider_name, is_active,
       (elapsed_minutes + 3) // 6 / 10 AS session_hours, fetch_attempts, successful_fetches
FROM ${login_intervals}
WHERE elapsed_minutes >= 3 AND successful_fetches >= 1 AND (NOT is_active OR fetch_attempts >= 2)
