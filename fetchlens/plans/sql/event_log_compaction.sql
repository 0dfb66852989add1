WITH with_user AS (FROM attempt_events WHERE user_id IS NOT NULL),
rates AS (FROM ${final_thread_status}),
sessions AS (WITH attempt_events AS (FROM with_user) FROM ${final_thread_status}),
marked AS (
    SELECT DISTINCT *,
           event_id IN (SELECT event_id FROM rates) AS wins_rates,
           event_id IN (SELECT event_id FROM sessions) AS wins_sessions
    FROM attempt_events)
SELECT * FROM marked WHERE wins_rates OR wins_sessions
