WITH marked AS (
    SELECT *,
           max(created_at) FILTER (succeeded) OVER pair AS success_at,
           max(created_at) FILTER (is_prompt) OVER pair AS prompt_at
    FROM ${session_threads}
    WHERE thread_id IS NOT NULL
    WINDOW pair AS (PARTITION BY user_id, provider_id))
SELECT user_id, provider_id, account_id, created_at AS last_attempt_at, status AS last_status,
       success_at AS last_success_at, prompt_at AS last_prompt_at,
       count(*) FILTER (success_at IS NULL OR created_at > success_at) OVER pair
           AS attempts_since_success,
       CASE WHEN prompt_at IS NOT NULL AND (success_at > prompt_at) IS NOT TRUE THEN 'needs_login'
            WHEN succeeded THEN 'healthy'
            ELSE 'failing' END AS health
FROM marked
WINDOW pair AS (PARTITION BY user_id, provider_id)
QUALIFY 1 = row_number() OVER (pair ORDER BY created_at DESC, event_id DESC)
