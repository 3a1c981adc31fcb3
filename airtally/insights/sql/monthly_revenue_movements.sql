-- Every customer's every month against the one before.
-- uses: agg_monthly_revenue
WITH grid AS (
    SELECT *, unnest(generate_series(DATE '2025-06-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS revenue_month
    FROM (SELECT DISTINCT customer_id FROM agg_monthly_revenue)
), compared AS (
    SELECT revenue_month, coalesce(total_revenue, 0) AS this_month,
           lag(coalesce(total_revenue, 0)) OVER in_order AS last_month,
           bool_or(total_revenue > 0) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS paid_earlier
    FROM grid LEFT JOIN agg_monthly_revenue USING (customer_id, revenue_month)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY revenue_month)
)
SELECT revenue_month,
       CASE
           WHEN this_month > 0 AND last_month > 0 THEN ['shrank', 'flat', 'grew'][sign(this_month - last_month) + 2]
           WHEN this_month > 0 THEN if(paid_earlier, 'returned', 'new')
           ELSE 'lost'
       END AS movement,
       count(*) AS customers, sum(this_month - last_month)::DECIMAL(28, 2) AS revenue_change
FROM compared
WHERE revenue_month >= DATE '2025-07-01' AND (this_month > 0 OR last_month > 0)
GROUP BY ALL
