WITH sessions AS (FROM ${valid_sessions}),
calendar AS (
    SELECT provider_id,
           unnest(generate_series(min(login_time)::DATE, DATE '2025-03-31', INTERVAL 1 DAY))::DATE
               AS session_date
    FROM sessions
    GROUP BY provider_id),
seen AS (
    SELECT *,
           login_time < session_date AND coalesce(next_login_time >= session_date, true) AS is_live,
           next_login_time::DATE = session_date AS ends
    FROM calendar JOIN sessions USING (provider_id))
SELECT provider_id, session_date,
       count(*) FILTER (is_live) AS live_at_start,
       count(*) FILTER (login_time::DATE = session_date) AS opened,
       count(*) FILTER (ends) AS closed,
       count(*) FILTER (is_live AND ends) / nullif(live_at_start, 0) AS logout_share
FROM seen
GROUP BY provider_id, session_date
