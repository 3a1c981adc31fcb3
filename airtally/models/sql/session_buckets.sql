-- Each session's bucket: short under 60 seconds, medium under 300, else long.
-- uses: stg_sessions
SELECT session_id, customer_id,
       if(session_duration_sec < 60, 'short', if(session_duration_sec < 300, 'medium', 'long')) AS session_bucket
FROM stg_sessions
