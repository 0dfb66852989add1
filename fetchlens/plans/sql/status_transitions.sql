WITH moves AS (
    SELECT thread_id, status AS from_status, lead(status) OVER steps AS to_status,
           epoch_us(lead(created_at) OVER steps) - epoch_us(created_at) AS micros
    FROM (SELECT DISTINCT * FROM attempt_events)
    WHERE thread_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL
    WINDOW steps AS (PARTITION BY thread_id ORDER BY created_at, event_id))
SELECT from_status, to_status,
       count(*) AS transitions,
       count(DISTINCT thread_id) AS threads,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       avg(micros) / 1e6 AS avg_seconds
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
