WITH extended AS (FROM ${log_with_feed}),
segments AS (WITH attempt_events AS (FROM extended) FROM ${account_segments}),
payload_rows AS (
    (WITH attempt_events AS (FROM extended) SELECT seg, a, s FROM ${daily_payload})
    UNION ALL BY NAME
    SELECT seg, count(*) AS n, bool_or(is_active) AS active
    FROM ${sessions_with_feed} LEFT JOIN segments USING (account_id)
    GROUP BY seg, user_id, account_id, provider_name)
SELECT seg,
       count(a) AS daily_rows,
       coalesce(sum(a), 0)::BIGINT AS attempts,
       coalesce(sum(s), 0)::BIGINT AS successes,
       count(n) AS session_rows,
       coalesce(sum(n), 0)::BIGINT AS sessions,
       count(*) FILTER (active) AS active_rows
FROM payload_rows
GROUP BY seg
