WITH marked AS (
    SELECT *, user_id IS NOT NULL
              AND max(loaded_at) OVER (PARTITION BY user_id) < TIMESTAMP '2025-03-01' AS dormant
    FROM attempt_events),
earlier AS (SELECT aid, sum(n) AS n FROM ${session_payload} GROUP BY aid),
later AS (
    WITH attempt_events AS (SELECT * REPLACE (if(dormant, NULL, user_id) AS user_id) FROM marked)
    SELECT aid, sum(n) AS n FROM ${session_payload} GROUP BY aid)
SELECT account_id, count(*) FILTER (dormant) AS cleared_rows,
       count(DISTINCT user_id) FILTER (dormant) AS erased_users,
       count(DISTINCT user_id) FILTER (NOT dormant) AS users_left,
       coalesce(max(earlier.n), 0)::BIGINT AS sessions_before,
       coalesce(max(later.n), 0)::BIGINT AS sessions_after
FROM marked
LEFT JOIN earlier ON account_id IS NOT DISTINCT FROM earlier.aid
LEFT JOIN later ON account_id IS NOT DISTINCT FROM later.aid
GROUP BY account_id
