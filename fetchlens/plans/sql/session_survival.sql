WITH sessions AS (FROM ${valid_sessions}),
endings AS (
    SELECT provider_id, session_hours, count(*) AS ended
    FROM sessions
    WHERE NOT is_active
    GROUP BY ALL),
risks AS (
    SELECT provider_id, session_hours,
           (SELECT count(*) FROM sessions s
            WHERE s.provider_id = e.provider_id AND s.session_hours >= e.session_hours) AS at_risk,
           ended
    FROM endings e)
SELECT *,
       product(1 - ended / at_risk) OVER (PARTITION BY provider_id ORDER BY session_hours)
           AS survival
FROM risks
