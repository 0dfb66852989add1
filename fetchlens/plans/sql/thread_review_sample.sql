SELECT thread_id, event_id, provider_id, outcome,
       count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS weight
FROM ${attempts}
WINDOW stratum AS (PARTITION BY provider_id, outcome)
QUALIFY row_number() OVER (stratum ORDER BY sha256(thread_id)) <= 5
