SELECT DISTINCT *
FROM attempt_events
WHERE loaded_at BETWEEN created_at AND created_at + INTERVAL 24 HOUR AND provider_id IS NOT NULL
