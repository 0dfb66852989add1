WITH timed AS (
    SELECT *, min(created_at) OVER (PARTITION BY thread_id) AS started_at
    FROM attempt_events
    WHERE thread_id IS NOT NULL AND created_at IS NOT NULL),
finishes AS (
    SELECT provider_id, initiator, (epoch_us(created_at) - epoch_us(started_at)) // 1000 AS ms
    FROM timed
    WHERE status = 'task_completed' AND provider_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY thread_id ORDER BY created_at, event_id))
SELECT provider_id, initiator,
       count(*) AS threads,
       list_sort(list(ms))[(threads + 1) // 2] AS p50_ms,
       list_sort(list(ms))[(95 * threads + 99) // 100] AS p95_ms,
       max(ms) AS max_ms
FROM finishes
GROUP BY provider_id, initiator
