-- The customer table with decimals and times as text.
-- uses: user_analytics
SELECT * REPLACE (
           replace(strftime(timezone('UTC', customer_since), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00'
               AS customer_since,
           total_revenue::VARCHAR AS total_revenue,
           total_data_used_mb::VARCHAR AS total_data_used_mb,
           avg_session_duration_sec::VARCHAR AS avg_session_duration_sec,
           arpu::VARCHAR AS arpu,
           avg_data_per_session_mb::VARCHAR AS avg_data_per_session_mb
       ),
       '2026-06-12T00:00:00+00:00' AS refreshed_at
FROM user_analytics
