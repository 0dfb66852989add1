WITH threads AS (
    SELECT thread_id,
           count(DISTINCT event_id) AS event_count,
           count(DISTINCT user_id) AS users,
           count(DISTINCT account_id) AS accounts,
           count(DISTINCT provider_id) AS providers,
           count(DISTINCT initiator) AS initiators
    FROM attempt_events
    WHERE thread_id IS NOT NULL
    GROUP BY thread_id)
SELECT threads.*, event_id AS winner_event_id
FROM threads LEFT JOIN ${attempts} USING (thread_id)
WHERE greatest(users, accounts, providers, initiators) > 1
