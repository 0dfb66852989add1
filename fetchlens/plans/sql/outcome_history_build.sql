WITH statements AS (
    SELECT *, 'log' AS origin FROM ${daily_payload}
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(dt AS DATE) AS dt), 'export' AS origin FROM ${rate_export_merge}
    WHERE dt IS NULL OR (length(dt) = 10 AND try_cast(dt AS DATE)::VARCHAR = dt)),
history AS (
    FROM statements
    QUALIFY 1 = row_number() OVER (PARTITION BY aid, pn, dt, ini ORDER BY origin <> 'log'))
SELECT date_trunc('month', dt)::DATE AS month_start, seg, origin, count(*) AS daily_rows,
       coalesce(sum(a), 0)::BIGINT AS attempts, coalesce(sum(s), 0)::BIGINT AS successes,
       coalesce(sum(l), 0)::BIGINT AS logins, coalesce(sum(ca), 0)::BIGINT AS captchas,
       coalesce(sum(f), 0)::BIGINT AS failures, coalesce(sum(b), 0)::BIGINT AS blocks,
       coalesce(printf('%.1f', successes / nullif(attempts, 0) * 100)::DOUBLE, 0) AS success_pct
FROM history
GROUP BY month_start, seg, origin
