-- The latest version of each session in the history, with the usage that it reported.
-- uses: session_versions
SELECT * EXCLUDE (ingested_at, place)
FROM session_versions
WHERE start_ts >= '2025-06-11 00:00:00Z' AND start_ts < '2026-06-12 00:00:00Z'
QUALIFY place = min(place) OVER (PARTITION BY session_id)
