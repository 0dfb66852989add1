SELECT account_id, provider_name, attempt_date, initiator,
       count(*) AS attempts,
       count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'login') AS logins,
       count(*) FILTER (outcome = 'captcha') AS captchas,
       count(*) FILTER (outcome = 'failed') AS failures,
       count(*) FILTER (outcome = 'blocked') AS blocks,
       seg
FROM ${attempts} LEFT JOIN ${account_segments} USING (account_id)
GROUP BY ALL
