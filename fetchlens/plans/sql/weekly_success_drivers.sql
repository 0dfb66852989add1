WITH weekly AS (
    SELECT week_start, provider_id, count(*) AS n, avg(succeeded::INT) AS rate,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS weight
    FROM ${attempts}
    WHERE created_at IS NOT NULL
    GROUP BY week_start, provider_id),
shifted AS (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly)
SELECT week_start, provider_id,
       coalesce(w.n, 0) AS attempts,
       coalesce(p.n, 0) AS prior_attempts,
       coalesce((w.rate - p.rate) * (w.weight + p.weight) / 2, 0) AS rate_effect,
       (coalesce(w.weight, 0) - coalesce(p.weight, 0))
           * coalesce((w.rate + p.rate) / 2, w.rate, p.rate) AS mix_effect
FROM weekly w FULL JOIN shifted p USING (week_start, provider_id)
WHERE week_start IN (SELECT week_start FROM weekly INTERSECT SELECT week_start FROM shifted)
