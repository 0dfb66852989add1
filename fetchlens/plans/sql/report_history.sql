WITH builds AS (
    SELECT unnest(range(DATE '2025-01-06', DATE '2025-04-01', INTERVAL 7 DAY))::DATE AS report_date),
known AS (
    SELECT report_date, date_trunc('week', created_at)::DATE AS week_start, status
    FROM builds JOIN attempt_events ON loaded_at < report_date
    WHERE thread_id IS NOT NULL AND provider_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_date, thread_id
        ORDER BY status IS DISTINCT FROM 'task_completed', created_at DESC NULLS LAST,
                 event_id DESC)),
today AS (
    SELECT week_start, count(*) AS n, count(*) FILTER (succeeded) AS s
    FROM ${attempts}
    GROUP BY week_start)
SELECT report_date, week_start,
       count(*) AS attempts,
       count(*) FILTER (status = 'task_completed') AS successes,
       coalesce(n, 0) AS final_attempts,
       coalesce(s, 0) AS final_successes
FROM known LEFT JOIN today USING (week_start)
WHERE week_start IS NOT NULL
GROUP BY ALL
