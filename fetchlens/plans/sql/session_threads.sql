-- The winners among the events with a user, as far as they have a time.
WITH with_user AS (FROM attempt_events WHERE user_id IS NOT NULL)
SELECT *,
       coalesce(status = 'task_completed', false) AS succeeded,
       coalesce(status IN ('login_requested', 'reconnect_requested'), false) AS is_prompt
FROM (WITH attempt_events AS (FROM with_user) FROM ${final_thread_status})
WHERE created_at IS NOT NULL
