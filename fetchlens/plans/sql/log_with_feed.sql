-- The event log together with the accepted lines of the feed.
SELECT * FROM attempt_events
UNION ALL BY NAME
SELECT * EXCLUDE (line_id, verdict) FROM ${event_feed_ingest} WHERE verdict = 'accepted'
