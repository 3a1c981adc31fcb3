-- The sessions that landed within 48 hours, and the later ones with other ids.
-- uses: session_versions, stg_sessions
WITH on_time AS (
    SELECT * EXCLUDE (reported_mb, ingested_at, place)
    FROM session_versions
    WHERE start_ts >= '2025-06-11 00:00:00Z' AND start_ts < '2026-06-12 00:00:00Z'
      AND ingested_at <= start_ts + INTERVAL 48 HOURS
    QUALIFY place = min(place) OVER (PARTITION BY session_id)
)
SELECT *, false AS inserted FROM on_time
UNION ALL
SELECT *, true FROM stg_sessions ANTI JOIN on_time USING (session_id)
