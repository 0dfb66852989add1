-- The winners of the threads that have an id, with the values that most statements derive.
SELECT *,
       created_at::DATE AS attempt_date,
       date_trunc('week', created_at)::DATE AS week_start,
       CASE WHEN status = 'task_completed' THEN 'success'
            WHEN status IN ('login_requested', 'reconnect_requested') THEN 'login'
            WHEN status = 'captcha_requested' THEN 'captcha'
            WHEN status = 'task_failed' THEN 'failed'
            WHEN status = 'url_blocked' THEN 'blocked'
            ELSE 'other' END AS outcome,
       outcome = 'success' AS succeeded,
       outcome IN ('captcha', 'failed', 'blocked') AS setback
FROM ${final_thread_status}
WHERE thread_id IS NOT NULL
