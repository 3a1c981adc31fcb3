-- Revenue per billed month.
-- uses: agg_monthly_revenue
SELECT customer_id, ratio(revenue, months) AS arpu, months AS active_revenue_months
FROM (SELECT customer_id, sum(total_revenue) AS revenue, count(*) AS months FROM agg_monthly_revenue GROUP BY ALL)
