WITH days AS (
    SELECT provider_id, attempt_date, count(*) FILTER (setback) / count(*) AS share
    FROM ${attempts}
    GROUP BY provider_id, attempt_date
    HAVING count(*) >= 2)
SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared_days,
       CASE WHEN abs(corr(a.share, b.share)) <= 1e-9 THEN 0 ELSE corr(a.share, b.share) END
           AS correlation
FROM days a JOIN days b ON a.attempt_date = b.attempt_date AND a.provider_id < b.provider_id
GROUP BY provider_a, provider_b
HAVING shared_days >= 7 AND min(a.share) < max(a.share) AND min(b.share) < max(b.share)
