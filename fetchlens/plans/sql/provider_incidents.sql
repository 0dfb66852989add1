WITH tried AS (FROM ${attempts} WHERE created_at IS NOT NULL),
days AS (
    SELECT provider_id, attempt_date, count(*) AS n, count(*) FILTER (succeeded) AS s
    FROM tried
    GROUP BY ALL),
bad AS (
    SELECT d.provider_id, d.attempt_date
    FROM days d
    JOIN days past
      ON past.provider_id = d.provider_id
     AND past.attempt_date BETWEEN d.attempt_date - 14 AND d.attempt_date - 1
    GROUP BY d.provider_id, d.attempt_date, d.n, d.s
    HAVING d.n >= 5 AND sum(past.n) >= 20 AND 2 * d.s * sum(past.n) < sum(past.s) * d.n),
runs AS (
    SELECT *,
           attempt_date - (row_number() OVER (PARTITION BY provider_id ORDER BY attempt_date))::INT
               AS run
    FROM bad)
SELECT provider_id,
       min(attempt_date) AS first_day,
       max(attempt_date) AS last_day,
       count(*) AS attempts,
       count(*) FILTER (succeeded) AS successes,
       count(DISTINCT account_id) FILTER (NOT succeeded) AS accounts_hit
FROM runs JOIN tried USING (provider_id, attempt_date)
GROUP BY provider_id, run
