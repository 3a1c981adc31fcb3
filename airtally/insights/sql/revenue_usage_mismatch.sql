-- Customers whose revenue and usage disagree.
-- uses: user_analytics
SELECT customer_id, total_revenue, total_data_used_mb,
       if(total_revenue > 0 AND total_data_used_mb > 0, total_revenue / total_data_used_mb, NULL) AS revenue_per_mb,
       CASE
           WHEN total_revenue <= 0 THEN 'usage_without_revenue'
           WHEN total_data_used_mb <= 0 THEN 'revenue_without_usage'
           WHEN total_revenue < 5 * total_data_used_mb THEN 'underbilled'
           WHEN total_revenue > 500 * total_data_used_mb THEN 'overbilled'
       END AS mismatch
FROM user_analytics
WHERE (total_revenue > 0 OR total_data_used_mb > 0) AND mismatch IS NOT NULL
