-- All rows of the session ids that have several in the history.
-- uses: timed_sessions
SELECT 'network_sessions' AS source, * EXCLUDE (ingested_at, event_ts, end_ts)
FROM timed_sessions
QUALIFY count(session_id) FILTER (event_ts >= '2025-06-11 00:00:00Z' AND event_ts < '2026-06-12 00:00:00Z')
    OVER (PARTITION BY session_id) > 1
