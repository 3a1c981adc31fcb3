-- All customers by value.
-- uses: user_analytics
SELECT customer_id, total_revenue, row_number() OVER by_value AS value_rank,
       ceil(10 * value_rank / count(*) OVER ())::INT AS decile,
       (sum(total_revenue) OVER by_value)::DECIMAL(28, 2) AS cumulative_revenue
FROM user_analytics
WINDOW by_value AS (ORDER BY total_revenue DESC, total_data_used_mb DESC, customer_id)
