SELECT provider_name, seg,
       count(*) AS sessions,
       count(*) FILTER (is_active) AS active_sessions,
       count(DISTINCT user_id) AS users,
       list_sort(list(session_hours))[(sessions + 3) // 4] AS p25_hours,
       list_sort(list(session_hours))[(sessions + 1) // 2] AS p50_hours,
       list_sort(list(session_hours))[(9 * sessions + 9) // 10] AS p90_hours,
       count(*) FILTER (session_hours < 24) AS under_day,
       count(*) FILTER (session_hours >= 24 AND session_hours < 168) AS under_week,
       count(*) FILTER (session_hours >= 168 AND session_hours < 720) AS under_month,
       count(*) FILTER (session_hours >= 720) AS longer
FROM ${valid_sessions} LEFT JOIN ${account_segments} USING (account_id)
GROUP BY provider_name, seg
