WITH windowed AS (
    SELECT *,
           date_trunc('hour', created_at) - to_hours(unnest(range(6))) AS window_start,
           status <> 'task_completed' AS bad
    FROM ${timely_events}
    WHERE status IN ('task_completed', 'task_failed', 'url_blocked'))
SELECT provider_id, window_start,
       count(*) AS event_count,
       count(*) FILTER (bad) AS bad_events,
       count(DISTINCT account_id) FILTER (bad) AS accounts_hit
FROM windowed
GROUP BY provider_id, window_start
HAVING event_count >= 5 AND 2 * bad_events > event_count
