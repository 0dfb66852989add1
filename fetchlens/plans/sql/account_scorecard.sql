WITH rated AS (
    SELECT *, avg(succeeded::INT) OVER (PARTITION BY provider_id) AS usual FROM ${attempts}),
live AS (SELECT account_id, count(*) AS n FROM ${valid_sessions} WHERE is_active GROUP BY ALL)
SELECT account_id, seg,
       count(*) AS attempts,
       count(*) FILTER (succeeded) AS successes,
       count(DISTINCT user_id) AS users,
       count(DISTINCT provider_id) AS providers,
       max(created_at) FILTER (succeeded) AS last_success_at,
       sum(usual) AS expected_successes,
       coalesce(n, 0) AS active_sessions
FROM rated JOIN ${account_segments} USING (account_id) LEFT JOIN live USING (account_id)
GROUP BY ALL
