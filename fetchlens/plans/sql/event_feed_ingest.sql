WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{')
                   THEN raw_json END AS line
    FROM event_feed),
checked AS (
    SELECT *,
           line ->> 'createdAt' AS time_text,
           CASE WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
                THEN try_cast(time_text AS TIMESTAMP) END AS created_at,
           CASE WHEN line IS NULL THEN 'malformed'
                WHEN event_id IS NULL THEN 'no_id'
                WHEN time_text IS NOT NULL AND created_at IS NULL THEN 'bad_time' END AS fault
    FROM objects),
verdicts AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN event_id IN (SELECT event_id FROM attempt_events)
                  OR row_number() OVER (
                         PARTITION BY event_id, fault ORDER BY received_at, line_id) > 1
                THEN 'duplicate'
                ELSE 'accepted' END AS verdict
    FROM checked),
kept AS (SELECT *, CASE WHEN verdict = 'accepted' THEN line END AS event FROM verdicts)
SELECT line_id, event_id, verdict,
       event ->> 'thread_id' AS thread_id,
       event ->> 'user_id' AS user_id,
       event ->> 'account_id' AS account_id,
       event ->> 'provider_id' AS provider_id,
       event ->> 'provider_name' AS provider_name,
       event ->> 'task_completion_status' AS status,
       event ->> 'initiator' AS initiator,
       CASE WHEN verdict = 'accepted' THEN created_at END AS created_at
FROM kept
