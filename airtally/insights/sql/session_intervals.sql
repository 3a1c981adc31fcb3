-- Sessions with a duration, as whole seconds since the epoch.
-- uses: stg_sessions
SELECT *, epoch_us(start_ts) // 1000000 AS opens, opens + session_duration_sec AS closes
FROM stg_sessions
WHERE session_duration_sec > 0
