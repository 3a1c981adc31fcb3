-- Quiet customers whose account is at least 30 days old.
-- uses: user_analytics
SELECT customer_id, customer_since, total_sessions, total_revenue,
       coalesce(customer_since <= '2026-05-13 00:00:00Z', false) AS eligible,
       eligible AND total_sessions < 5 AND total_revenue < 1000 AS at_risk
FROM user_analytics
