WITH marked AS (
    SELECT *,
           event_id > min(event_id) OVER (
               PARTITION BY thread_id, user_id, account_id, provider_id, provider_name, status,
                            initiator, created_at) AS is_resent,
           ['task_completed', 'login_requested', 'reconnect_requested', 'captcha_requested',
            'task_failed', 'url_blocked'] AS known,
           NOT coalesce(list_contains(known, status), false) AS lacks_outcome
    FROM attempt_events)
SELECT loaded_at::DATE AS load_date,
       count(*) AS loaded_rows,
       count(*) - count(DISTINCT event_id) AS repeated_rows,
       count(DISTINCT event_id) FILTER (is_resent) AS resent,
       count(DISTINCT event_id) FILTER (thread_id IS NULL) AS no_thread,
       count(DISTINCT event_id) FILTER (user_id IS NULL) AS no_user,
       count(DISTINCT event_id) FILTER (account_id IS NULL) AS no_account,
       count(DISTINCT event_id) FILTER (provider_id IS NULL) AS no_provider,
       count(DISTINCT event_id) FILTER (created_at IS NULL) AS no_time,
       count(DISTINCT event_id) FILTER (lacks_outcome) AS no_outcome,
       count(DISTINCT event_id)
           FILTER (lacks_outcome AND list_contains(known, lower(trim(status, ' ')))) AS misspelled,
       count(DISTINCT event_id) FILTER (created_at > loaded_at) AS clock_ahead
FROM marked
GROUP BY load_date
