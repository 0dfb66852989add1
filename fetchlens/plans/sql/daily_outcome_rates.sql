WITH counts AS (
    SELECT account_id, provider_name, created_at::DATE AS attempt_date, initiator,
           count(thread_id) AS attempts,
           count(*) FILTER (status IN ('login_requested', 'reconnect_requested')) AS n_login,
           count(*) FILTER (status = 'task_completed') AS n_success,
           count(*) FILTER (status = 'captcha_requested') AS n_captcha,
           count(*) FILTER (status = 'task_failed') AS n_failed,
           count(*) FILTER (status = 'url_blocked') AS n_blocked
    FROM ${final_thread_status}
    GROUP BY ALL)
SELECT account_id, provider_name, attempt_date, initiator, attempts,
       round((COLUMNS('^n_(.+)') / nullif(attempts, 0) * 100)::VARCHAR::DECIMAL(38, 24), 2)::DOUBLE
           AS "\1_pct"
FROM counts
