-- Lifetime usage per id.
-- uses: stg_sessions
SELECT customer_id, megabytes::DECIMAL(18, 2) AS total_data_used_mb,
       ratio(seconds, total_sessions) AS avg_session_duration_sec, total_sessions
FROM (
    SELECT customer_id, sum(data_used_mb) AS megabytes, sum(session_duration_sec) AS seconds, count(*) AS total_sessions
    FROM stg_sessions
    GROUP BY customer_id
)
