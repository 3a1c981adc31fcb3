-- One row per id in any staged table.
-- uses: stg_customers, agg_user_revenue, agg_arpu, agg_user_usage, agg_session_distribution
SELECT customer_id,
       if(known, customer_name, 'Unknown') AS customer_name, email, if(known, country, 'Unknown') AS country,
       customer_since,
       coalesce(COLUMNS([
           'total_revenue', 'total_transactions', 'total_data_used_mb', 'avg_session_duration_sec', 'total_sessions',
           'arpu', 'short_sessions', 'medium_sessions', 'long_sessions'
       ]), 0),
       ratio(total_data_used_mb, total_sessions) AS avg_data_per_session_mb,
       known IS NOT NULL AS has_profile
FROM (SELECT *, true AS known FROM stg_customers)
FULL JOIN agg_user_revenue USING (customer_id)
FULL JOIN agg_user_usage USING (customer_id)
FULL JOIN agg_arpu USING (customer_id)
FULL JOIN agg_session_distribution USING (customer_id)
