WITH threads AS (FROM ${session_threads} WHERE thread_id IS NOT NULL)
SELECT t.provider_id,
       (date_sub('hour', p.created_at, t.created_at) // 24)::INT AS age_days,
       count(*) AS attempts,
       count(*) FILTER (t.succeeded) AS successes,
       count(*) FILTER (t.is_prompt) AS prompts
FROM threads t
ASOF LEFT JOIN (FROM threads WHERE is_prompt) p
  ON t.user_id = p.user_id AND t.provider_id = p.provider_id AND t.created_at > p.created_at
GROUP BY ALL
