WITH daily AS (
    SELECT provider_id, created_at::DATE AS valid_from, provider_name
    FROM attempt_events
    WHERE provider_id IS NOT NULL AND created_at IS NOT NULL AND provider_name <> ''
    GROUP BY provider_id, valid_from, provider_name
    QUALIFY 1 = row_number() OVER (
        PARTITION BY provider_id, valid_from ORDER BY count(DISTINCT event_id) DESC, provider_name)),
renames AS (
    FROM daily
    QUALIFY provider_name IS DISTINCT FROM
            lag(provider_name) OVER (PARTITION BY provider_id ORDER BY valid_from))
SELECT provider_id, valid_from, lead(valid_from) OVER runs AS valid_to, provider_name,
       (row_number() OVER runs)::INT AS version_no
FROM renames
WINDOW runs AS (PARTITION BY provider_id ORDER BY valid_from)
