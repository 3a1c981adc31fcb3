-- Distinct customers in the days up to each date.
-- uses: stg_sessions
SELECT activity_date,
       count(DISTINCT customer_id) FILTER (active_on = activity_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (active_on > activity_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT unnest(generate_series(DATE '2025-06-11', DATE '2026-06-11', INTERVAL 1 DAY))::DATE AS activity_date)
LEFT JOIN (SELECT DISTINCT customer_id, utc_date(start_ts) AS active_on FROM stg_sessions)
       ON active_on > activity_date - 30 AND active_on <= activity_date
GROUP BY activity_date
