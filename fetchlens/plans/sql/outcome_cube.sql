SELECT grouping(seg, provider_name, initiator, week_start)::INT AS rolled_up,
       seg, provider_name, initiator, week_start,
       count(*) AS attempts,
       count(*) FILTER (outcome = 'success') AS successes,
       count(*) FILTER (outcome = 'login') AS logins,
       count(*) FILTER (outcome = 'captcha') AS captchas,
       count(*) FILTER (outcome = 'failed') AS failures,
       count(*) FILTER (outcome = 'blocked') AS blocks,
       count(DISTINCT account_id) AS accounts
FROM ${attempts} LEFT JOIN ${account_segments} USING (account_id)
GROUP BY CUBE (seg, provider_name, initiator, week_start)
HAVING count(*) > 0
