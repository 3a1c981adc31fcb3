-- Raw sessions of the history that end before they start.
-- uses: timed_sessions
SELECT 'network_sessions' AS source, * EXCLUDE (ingested_at, event_ts, end_ts)
FROM timed_sessions
WHERE end_ts < event_ts AND event_ts >= '2025-06-11 00:00:00Z' AND event_ts < '2026-06-12 00:00:00Z'
