-- Revenue and ARPU rebuilt in full after the second extract is upserted, with the customers that it affects.
-- uses: upsert_billing_reextract
WITH affected AS (
    SELECT customer_id FROM reextracted_month
    UNION
    SELECT customer_id FROM stg_billing SEMI JOIN reextracted_month USING (transaction_id)
)
SELECT customer_id, total_revenue, total_transactions, ratio(total_revenue, active_revenue_months) AS arpu,
       active_revenue_months, customer_id IN (FROM affected) AS refreshed
FROM (
    SELECT customer_id, sum(amount)::DECIMAL(18, 2) AS total_revenue, count(*) AS total_transactions,
           count(DISTINCT utc_month(transaction_ts)) AS active_revenue_months
    FROM upsert_billing_reextract
    GROUP BY customer_id
)
