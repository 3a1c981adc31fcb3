-- Sessions more than 720 hours after the last payment.
-- uses: stg_billing, stg_sessions
WITH payments AS (
    SELECT customer_id AS payer, max(transaction_id) AS last_transaction_id, transaction_ts AS last_payment_ts
    FROM stg_billing
    WHERE amount > 0
    GROUP BY ALL
)
SELECT session_id, customer_id, start_ts, data_used_mb, last_transaction_id, last_payment_ts
FROM stg_sessions ASOF LEFT JOIN payments ON customer_id = payer AND start_ts >= last_payment_ts
WHERE data_used_mb > 0 AND start_ts >= '2025-07-11 00:00:00Z'
  AND coalesce(start_ts > last_payment_ts + INTERVAL 720 HOURS, true)
