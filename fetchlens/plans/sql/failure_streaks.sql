WITH numbered AS (
    SELECT *,
           count(*) FILTER (succeeded) OVER (
               PARTITION BY user_id, provider_id ORDER BY created_at DESC, event_id DESC)
               AS successes_ahead
    FROM ${attempts}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT first(event_id ORDER BY created_at, event_id) AS first_event_id,
       user_id, provider_id,
       min(created_at) AS started_at,
       max(created_at) FILTER (NOT succeeded) AS last_at,
       count(*) FILTER (NOT succeeded) AS attempts,
       max(created_at) FILTER (succeeded) AS recovered_at
FROM numbered
GROUP BY user_id, provider_id, successes_ahead
HAVING attempts >= 3
