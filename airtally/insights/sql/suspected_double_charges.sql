-- Charges within five minutes of an equal one.
-- uses: stg_billing
SELECT *, lag(transaction_id) OVER equal_charges AS previous_transaction_id,
       lag(transaction_ts) OVER equal_charges AS previous_ts
FROM stg_billing
WHERE amount > 0
WINDOW equal_charges AS (PARTITION BY customer_id, amount ORDER BY transaction_ts, transaction_id)
QUALIFY transaction_ts <= previous_ts + INTERVAL 300 SECONDS
