-- Every session's bucket, with those that a load from 30 May 2026 on labels again.
-- uses: session_buckets
SELECT session_buckets.*, start_ts >= '2026-05-30 00:00:00Z' AS refreshed
FROM session_buckets JOIN stg_sessions USING (session_id)
