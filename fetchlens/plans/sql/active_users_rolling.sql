WITH used AS (
    SELECT DISTINCT seg, user_id, attempt_date
    FROM ${attempts} LEFT JOIN ${account_segments} USING (account_id)
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
calendar AS (
    SELECT seg,
           unnest((SELECT generate_series(min(attempt_date), max(attempt_date), INTERVAL 1 DAY)
                   FROM used))::DATE AS day
    FROM (SELECT DISTINCT seg FROM used))
SELECT c.seg, day AS attempt_date,
       count(DISTINCT user_id) FILTER (u.attempt_date = day) AS users_1d,
       count(DISTINCT user_id) FILTER (u.attempt_date > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d
FROM calendar c
LEFT JOIN used u ON u.seg IS NOT DISTINCT FROM c.seg AND u.attempt_date BETWEEN day - 27 AND day
GROUP BY c.seg, day
