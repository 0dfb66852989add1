WITH per_cap AS (
    SELECT unnest([100, 1000, 10000, 100000])::BIGINT AS row_cap, place, attempts,
           round_even(success_pct * attempts / 100, 0) AS successes
    FROM ${ranked_daily_groups})
SELECT row_cap,
       count(*) FILTER (place <= row_cap) AS kept_rows,
       count(*) FILTER (place > row_cap) AS dropped_rows,
       coalesce(sum(attempts) FILTER (place <= row_cap), 0)::BIGINT AS kept_attempts,
       coalesce(sum(successes) FILTER (place <= row_cap), 0)::BIGINT AS kept_successes,
       coalesce(100 * kept_successes / nullif(kept_attempts, 0), 0) AS capped_pct,
       coalesce(100 * sum(successes) / nullif(sum(attempts), 0), 0) AS full_pct
FROM (SELECT unnest([100, 1000, 10000, 100000])::BIGINT AS row_cap)
LEFT JOIN per_cap USING (row_cap)
GROUP BY row_cap
