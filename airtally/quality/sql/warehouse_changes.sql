-- How the customer table differs from the earlier one.
-- uses: earlier_user_analytics, user_analytics
SELECT customer_id, if(was.customer_id IS NULL, 'added', 'changed') AS change_kind,
       if(was.customer_id IS NULL, NULL, concat_ws(
           ',',
           if(fresh.customer_name IS DISTINCT FROM was.customer_name, 'customer_name', NULL),
           if(fresh.email IS DISTINCT FROM was.email, 'email', NULL),
           if(fresh.country IS DISTINCT FROM was.country, 'country', NULL),
           if(fresh.customer_since IS DISTINCT FROM was.customer_since, 'customer_since', NULL),
           if(fresh.total_revenue IS DISTINCT FROM was.total_revenue, 'total_revenue', NULL),
           if(fresh.total_transactions IS DISTINCT FROM was.total_transactions, 'total_transactions', NULL),
           if(fresh.total_data_used_mb IS DISTINCT FROM was.total_data_used_mb, 'total_data_used_mb', NULL),
           if(fresh.avg_session_duration_sec <> was.avg_session_duration_sec, 'avg_session_duration_sec', NULL),
           if(fresh.total_sessions IS DISTINCT FROM was.total_sessions, 'total_sessions', NULL),
           if(fresh.arpu IS DISTINCT FROM was.arpu, 'arpu', NULL),
           if(fresh.short_sessions IS DISTINCT FROM was.short_sessions, 'short_sessions', NULL),
           if(fresh.medium_sessions IS DISTINCT FROM was.medium_sessions, 'medium_sessions', NULL),
           if(fresh.long_sessions IS DISTINCT FROM was.long_sessions, 'long_sessions', NULL),
           if(fresh.avg_data_per_session_mb <> was.avg_data_per_session_mb, 'avg_data_per_session_mb', NULL)
       )) AS changed_columns,
       (fresh.total_revenue - coalesce(was.total_revenue, 0))::DECIMAL(18, 2) AS revenue_delta,
       (fresh.total_data_used_mb - coalesce(was.total_data_used_mb, 0))::DECIMAL(18, 2) AS usage_delta_mb
FROM (FROM user_analytics EXCEPT FROM earlier_user_analytics) AS fresh
LEFT JOIN earlier_user_analytics AS was USING (customer_id)
