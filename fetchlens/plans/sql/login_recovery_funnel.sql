WITH waits AS (
    SELECT i.*,
           CASE WHEN successful_fetches > 0 THEN date_sub('second', login_time, created_at) END
               AS seconds
    FROM ${login_intervals} i
    ASOF LEFT JOIN (FROM ${session_threads} WHERE succeeded) s
      ON i.user_id = s.user_id AND i.provider_id = s.provider_id AND login_time < created_at)
SELECT provider_id,
       count(*) AS prompts,
       count(*) FILTER (waits.fetch_attempts > 0) AS tried,
       count(seconds) AS recovered,
       count(session_hours) AS confirmed,
       list_sort(list(seconds), 'ASC', 'NULLS LAST')[(recovered + 1) // 2] AS p50_wait_seconds
FROM waits LEFT JOIN ${valid_sessions} USING (user_id, provider_id, login_time)
GROUP BY provider_id
