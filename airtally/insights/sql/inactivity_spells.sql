-- Active days that 30 or more idle ones follow.
-- uses: staged_activity
SELECT *, lead(last_active_date) OVER (PARTITION BY customer_id ORDER BY last_active_date) AS next_active_date,
       (coalesce(next_active_date, DATE '2026-06-12') - last_active_date - 1)::INT AS idle_days
FROM (SELECT DISTINCT customer_id, utc_date(event_ts) AS last_active_date FROM staged_activity)
QUALIFY idle_days >= 30
