WITH tried AS (FROM ${attempts} WHERE created_at IS NOT NULL),
calendar AS (
    SELECT provider_id,
           unnest(generate_series(min(attempt_date), max(attempt_date), INTERVAL 1 DAY))::DATE AS day
    FROM tried
    GROUP BY provider_id)
SELECT c.provider_id, day AS attempt_date,
       count(*) FILTER (t.attempt_date = day) AS attempts,
       count(*) FILTER (t.attempt_date = day AND succeeded) AS successes,
       count(event_id) AS attempts_7d,
       count(*) FILTER (succeeded) AS successes_7d,
       successes_7d / nullif(attempts_7d, 0) AS success_rate_7d
FROM calendar c
LEFT JOIN tried t ON t.provider_id = c.provider_id AND t.attempt_date BETWEEN day - 6 AND day
GROUP BY c.provider_id, day
