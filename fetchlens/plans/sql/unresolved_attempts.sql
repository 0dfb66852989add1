SELECT thread_id, provider_id, account_id, status, created_at,
       date_sub('minute', created_at, TIMESTAMP '2025-04-01') AS silent_minutes,
       (SELECT count(DISTINCT e.event_id) FROM attempt_events e WHERE e.thread_id = a.thread_id)
           AS event_count
FROM ${attempts} a
WHERE outcome = 'other' AND (created_at IS NULL OR created_at <= TIMESTAMP '2025-03-31 23:00:00')
