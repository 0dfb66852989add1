SELECT thread_id, event_id, user_id, account_id, provider_id, provider_name, status, initiator,
       created_at
FROM attempt_events
WHERE provider_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY thread_id
    ORDER BY status IS DISTINCT FROM 'task_completed', created_at DESC NULLS LAST, event_id DESC)
