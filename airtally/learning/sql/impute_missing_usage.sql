-- Each bucket's least-squares line at the durations of its sessions without usage.
-- uses: chosen_sessions, session_buckets
WITH timed AS (
    FROM chosen_sessions JOIN session_buckets USING (session_id, customer_id) WHERE session_duration_sec > 0
), lines AS (
    SELECT session_bucket, avg(reported_mb) AS mean_mb, avg(session_duration_sec) AS mean_sec,
           if(count(DISTINCT session_duration_sec) > 1, regr_slope(reported_mb, session_duration_sec), 0) AS slope
    FROM timed
    WHERE reported_mb >= 0
    GROUP BY session_bucket
)
SELECT session_id, customer_id, session_bucket, session_duration_sec,
       if(slope IS NULL, NULL, greatest(mean_mb + slope * (session_duration_sec - mean_sec), 0)) AS estimated_mb
FROM timed LEFT JOIN lines USING (session_bucket)
WHERE reported_mb IS NULL
