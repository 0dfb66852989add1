WITH timely AS (FROM ${timely_events} WHERE user_id IS NOT NULL)
SELECT event_id, user_id, provider_id, created_at AS prompted_at,
       (SELECT min(s.created_at) FROM timely s
        WHERE s.user_id = p.user_id AND s.provider_id = p.provider_id
          AND s.status = 'task_completed'
          AND s.created_at > p.created_at AND s.created_at <= p.created_at + INTERVAL 24 HOUR)
           AS resolved_at
FROM timely p
WHERE status IN ('login_requested', 'reconnect_requested')
