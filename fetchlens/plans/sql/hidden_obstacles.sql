WITH met AS (
    SELECT a.provider_id,
           list(e.status) FILTER (e.created_at < a.created_at) AS earlier,
           list(e.status) FILTER (e.created_at > a.created_at) AS later
    FROM ${attempts} a JOIN attempt_events e USING (thread_id)
    WHERE succeeded
    GROUP BY thread_id, a.provider_id)
SELECT provider_id,
       count(*) AS successes,
       successes - count(*) FILTER (earlier && [
           'login_requested', 'reconnect_requested', 'captcha_requested', 'task_failed',
           'url_blocked']) AS clean,
       count(*) FILTER (earlier && ['login_requested', 'reconnect_requested']) AS after_login,
       count(*) FILTER (earlier && ['captcha_requested']) AS after_captcha,
       count(*) FILTER (earlier && ['task_failed']) AS after_failure,
       count(*) FILTER (earlier && ['url_blocked']) AS after_block,
       count(*) FILTER (later && ['task_failed']) AS failed_later
FROM met
GROUP BY provider_id
