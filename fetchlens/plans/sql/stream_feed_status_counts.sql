SELECT date_trunc('hour', created_at) AS event_hour, provider_id, status, count(*) AS event_count
FROM ${event_feed_ingest}
WHERE verdict = 'accepted'
GROUP BY ALL
