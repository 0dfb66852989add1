WITH customers AS (FROM ${account_segments} WHERE seg = 'customer_live'),
outcomes AS (
    SELECT provider_id,
           count(*) AS attempts,
           count(*) FILTER (outcome = 'success') AS successes,
           count(*) FILTER (outcome = 'login') AS logins,
           count(*) FILTER (outcome = 'captcha') AS captchas,
           count(*) FILTER (outcome = 'failed') AS failures,
           count(*) FILTER (outcome = 'blocked') AS blocks,
           count(DISTINCT account_id) AS accounts,
           accounts - count(DISTINCT account_id) FILTER (succeeded) AS unserved_accounts,
           successes / attempts AS success_rate
    FROM ${attempts} SEMI JOIN customers USING (account_id)
    GROUP BY provider_id),
lifetimes AS (
    SELECT provider_id, count(*) AS n, list_sort(list(session_hours))[(n + 1) // 2] AS p50_hours
    FROM ${valid_sessions} SEMI JOIN customers USING (account_id)
    GROUP BY provider_id)
SELECT provider_id,
       row_number() OVER (ORDER BY attempts - successes DESC, provider_id) AS place,
       outcomes.* EXCLUDE (provider_id),
       coalesce(n, 0) AS sessions,
       p50_hours
FROM outcomes LEFT JOIN lifetimes USING (provider_id)
