-- Revenue per billed id and month.
-- uses: stg_billing
SELECT customer_id, utc_month(transaction_ts) AS revenue_month, sum(amount)::DECIMAL(18, 2) AS total_revenue
FROM stg_billing
GROUP BY ALL
