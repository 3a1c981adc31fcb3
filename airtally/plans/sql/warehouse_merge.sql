-- The earlier customer table with the current profiles and metrics merged in.
-- uses: earlier_user_analytics, apply_customer_updates, user_analytics_all_ids
WITH metrics AS (
    SELECT * EXCLUDE (customer_name, email, country, customer_since, has_profile) FROM user_analytics_all_ids
), fresh AS (
    SELECT profiles.* EXCLUDE (updated_at), coalesce(COLUMNS(metrics.* EXCLUDE (customer_id)), 0)
    FROM apply_customer_updates AS profiles LEFT JOIN metrics ON metrics.customer_id = profiles.customer_id
)
SELECT *, 'kept' AS merge_action FROM earlier_user_analytics ANTI JOIN fresh USING (customer_id)
UNION ALL
SELECT *, if(customer_id IN (SELECT customer_id FROM earlier_user_analytics), 'updated', 'inserted') FROM fresh
