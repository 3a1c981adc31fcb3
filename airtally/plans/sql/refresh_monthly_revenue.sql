-- Monthly revenue rebuilt in full after May 2026 is replaced, with the customer-months that this affects.
-- uses: replace_billing_window
WITH affected AS (
    SELECT DISTINCT customer_id, utc_month(transaction_ts) AS revenue_month, true AS refreshed
    FROM (FROM stg_billing UNION ALL FROM reextracted_month)
    WHERE utc_month(transaction_ts) = DATE '2026-05-01'
       OR transaction_id IN (SELECT transaction_id FROM reextracted_month)
)
SELECT * REPLACE (coalesce(refreshed, false) AS refreshed)
FROM (
    SELECT customer_id, utc_month(transaction_ts) AS revenue_month, sum(amount)::DECIMAL(18, 2) AS total_revenue
    FROM replace_billing_window
    GROUP BY ALL
)
LEFT JOIN affected USING (customer_id, revenue_month)
