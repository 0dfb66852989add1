-- The peak is always reached at the start of some thread, so only those instants are counted.
WITH spans AS (
    SELECT thread_id, min(created_at) AS first_at, max(created_at) AS last_at
    FROM attempt_events WHERE thread_id IS NOT NULL AND created_at IS NOT NULL GROUP BY thread_id),
scoped AS (
    SELECT provider_id, first_at, last_at FROM spans JOIN ${final_thread_status} USING (thread_id)
    UNION ALL
    SELECT NULL, first_at, last_at FROM spans),
runs AS (
    SELECT provider_id, midnight::DATE AS run_date, greatest(first_at, midnight) AS since,
           least(last_at, midnight + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest(generate_series(first_at::DATE, last_at::DATE, INTERVAL 1 DAY)) AS midnight
          FROM scoped)),
levels AS (
    SELECT *, (SELECT count(*) FROM runs AS other
               WHERE other.provider_id IS NOT DISTINCT FROM runs.provider_id
                 AND other.run_date = runs.run_date
                 AND runs.since BETWEEN other.since AND other.until) AS running
    FROM runs)
SELECT provider_id, run_date, count(*) AS threads, max(running) AS peak,
       first(since ORDER BY running DESC, since) AS peak_at,
       sum(epoch_us(until) - epoch_us(since))::DOUBLE / 1e6 AS busy_seconds
FROM levels
GROUP BY provider_id, run_date
