WITH threads AS (FROM ${session_threads}),
prompts AS (
    SELECT DISTINCT ON (user_id, provider_id, created_at)
           user_id, provider_id, created_at AS login_time, account_id, provider_name
    FROM threads
    WHERE is_prompt
    ORDER BY event_id DESC),
bounds AS (
    SELECT p.*, later.login_time AS next_login_time
    FROM prompts p
    ASOF LEFT JOIN prompts later
      ON p.user_id = later.user_id AND p.provider_id = later.provider_id
     AND p.login_time < later.login_time)
SELECT b.user_id, b.provider_id, login_time, next_login_time, b.account_id, b.provider_name,
       next_login_time IS NULL AS is_active,
       date_sub('minute', login_time, coalesce(next_login_time, TIMESTAMP '2025-04-01'))
           AS elapsed_minutes,
       count(t.event_id) AS fetch_attempts,
       count(*) FILTER (t.succeeded) AS successful_fetches
FROM bounds b
LEFT JOIN threads t
  ON t.user_id = b.user_id AND t.provider_id = b.provider_id
 AND t.created_at > login_time AND t.created_at < coalesce(next_login_time, 'infinity')
GROUP BY ALL
