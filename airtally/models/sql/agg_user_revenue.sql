-- Lifetime revenue per billed id.
-- uses: stg_billing
SELECT customer_id, sum(amount)::DECIMAL(18, 2) AS total_revenue, count(*) AS total_transactions
FROM stg_billing
GROUP BY customer_id
