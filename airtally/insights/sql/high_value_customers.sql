-- The hundred best customers.
-- uses: user_analytics
SELECT customer_id, row_number() OVER (ORDER BY total_revenue DESC, total_data_used_mb DESC, customer_id) AS value_rank,
       customer_name, country, total_revenue, total_data_used_mb, arpu
FROM user_analytics
QUALIFY value_rank <= 100
