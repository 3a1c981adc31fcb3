-- Activity of ids without a profile.
-- uses: staged_activity, stg_customers
SELECT customer_id,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total_revenue, count(amount) AS total_transactions,
       coalesce(sum(data_used_mb), 0)::DECIMAL(18, 2) AS total_data_used_mb, count(data_used_mb) AS total_sessions,
       min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM staged_activity ANTI JOIN stg_customers USING (customer_id)
GROUP BY customer_id
