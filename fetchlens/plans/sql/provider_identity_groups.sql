WITH RECURSIVE
spellings AS (
    SELECT DISTINCT provider_id, nullif(lower(trim(provider_name, ' ')), '') AS name
    FROM attempt_events
    WHERE provider_id IS NOT NULL),
reach(provider_id, reached) AS (
    SELECT provider_id, provider_id FROM spellings
    UNION
    SELECT reach.provider_id, other.provider_id
    FROM reach
    JOIN spellings own ON own.provider_id = reached
    JOIN spellings other ON other.name = own.name)
SELECT reach.provider_id,
       min(reached) AS group_id,
       count(DISTINCT reached) AS group_size,
       count(event_id) AS group_attempts,
       count(*) FILTER (succeeded) AS group_successes
FROM reach LEFT JOIN ${attempts} a ON a.provider_id = reached
GROUP BY reach.provider_id
