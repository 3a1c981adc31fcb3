-- Active members of each signup month in each later month.
-- uses: staged_activity, stg_customers
WITH members AS (
    SELECT customer_id, utc_month(customer_since) AS cohort_month,
           unnest(generate_series(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS activity_month
    FROM stg_customers
)
SELECT cohort_month, activity_month, count(DISTINCT customer_id) AS cohort_size,
       count(DISTINCT customer_id) FILTER (event_ts IS NOT NULL) AS active_customers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, active_customers / cohort_size AS retention
FROM members
LEFT JOIN (SELECT *, utc_month(event_ts) AS activity_month FROM staged_activity) USING (customer_id, activity_month)
WHERE activity_month >= cohort_month
GROUP BY cohort_month, activity_month
