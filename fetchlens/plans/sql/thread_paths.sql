WITH changes AS (
    FROM (SELECT DISTINCT * FROM attempt_events)
    WHERE thread_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL
    QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY thread_id ORDER BY created_at, event_id)),
paths AS (
    SELECT string_agg(status, ' > ' ORDER BY created_at, event_id) AS status_path
    FROM changes
    GROUP BY thread_id)
SELECT status_path,
       count(*) AS threads,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, status_path) AS place
FROM paths
GROUP BY status_path
