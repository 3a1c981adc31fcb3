-- Usage over the whole history, with the customers that a load from 30 May 2026 on affects.
-- uses: agg_user_usage, agg_session_distribution
WITH second_load AS (
    FROM stg_sessions WHERE start_ts >= '2026-05-30 00:00:00Z'
), first_load AS (
    FROM session_versions
    WHERE start_ts >= '2025-06-11 00:00:00Z' AND start_ts < '2026-06-01 00:00:00Z'
    QUALIFY place = min(place) OVER (PARTITION BY session_id)
), affected AS (
    SELECT customer_id FROM second_load
    UNION
    SELECT customer_id FROM first_load SEMI JOIN second_load USING (session_id)
)
SELECT *, customer_id IN (FROM affected) AS refreshed
FROM agg_user_usage JOIN agg_session_distribution USING (customer_id)
