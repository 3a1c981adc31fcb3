-- Activity by month and country, with subtotals.
-- uses: staged_activity, stg_customers
WITH placed AS (
    SELECT staged_activity.*, strftime(utc_date(event_ts), '%Y-%m') AS in_month,
           coalesce(country, 'Unknown') AS in_country
    FROM staged_activity LEFT JOIN stg_customers USING (customer_id)
), cubed AS (
    SELECT ['month_country', 'month', 'country', 'total'][grouping(in_month, in_country) + 1] AS grain,
           coalesce(in_month, 'all') AS activity_month, coalesce(in_country, 'all') AS country,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
           coalesce(sum(placed.data_used_mb), 0)::DECIMAL(28, 2) AS data_used_mb,
           count(placed.data_used_mb) AS sessions,
           count(DISTINCT customer_id) FILTER (amount IS NOT NULL) AS billed_customers,
           count(DISTINCT customer_id) AS active_customers
    FROM placed
    GROUP BY CUBE (in_month, in_country)
)
SELECT *, ratio(revenue, active_customers) AS revenue_per_active FROM cubed WHERE active_customers > 0
