SELECT count(*) AS daily_rows,
       coalesce(sum(a), 0)::BIGINT AS attempts,
       coalesce(sum(s), 0)::BIGINT AS successes,
       coalesce(printf('%.1f', successes / nullif(attempts, 0) * 100)::DOUBLE, 0) AS success_pct
FROM ${daily_payload}
