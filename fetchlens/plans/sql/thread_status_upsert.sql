WITH extended AS (FROM ${log_with_feed})
SELECT fresh.*,
       CASE WHEN stale.event_id IS NULL THEN 'added'
            WHEN stale.event_id = fresh.event_id THEN 'kept'
            ELSE 'changed' END AS change_kind
FROM (WITH attempt_events AS (FROM extended) FROM ${final_thread_status}) fresh
LEFT JOIN ${final_thread_status} stale ON stale.thread_id IS NOT DISTINCT FROM fresh.thread_id
