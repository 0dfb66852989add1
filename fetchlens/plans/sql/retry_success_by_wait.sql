WITH retried AS (
    SELECT *, lead(created_at) OVER tries AS retry_at, lead(succeeded) OVER tries AS retry_succeeded
    FROM ${attempts}
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW tries AS (PARTITION BY user_id, provider_id ORDER BY created_at, event_id))
SELECT provider_id, status,
       CASE WHEN retry_at IS NULL THEN 'never'
            WHEN retry_at < created_at + INTERVAL 1 HOUR THEN 'under_hour'
            WHEN retry_at < created_at + INTERVAL 24 HOUR THEN 'under_day'
            ELSE 'longer' END AS wait_band,
       count(*) AS setbacks,
       count(*) FILTER (retry_succeeded) AS retry_successes
FROM retried
WHERE setback
GROUP BY ALL
