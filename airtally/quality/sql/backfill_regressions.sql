-- The transactions for which the last run chose another version than the best that any run read.
-- uses: billing_versions, run_ranges
WITH loaded AS (
    FROM billing_versions
    JOIN run_ranges ON transaction_ts >= range_start AND transaction_ts < window_end AND ingested_at < started_at
), staged AS (
    FROM loaded
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY started_at DESC, run_id DESC, place) = 1
), newest AS (
    FROM loaded
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place) = 1
)
SELECT transaction_id, staged.customer_id, staged.amount, staged.transaction_ts, staged.run_id,
       newest.customer_id AS newest_customer_id, newest.amount AS newest_amount, newest.transaction_ts AS newest_ts
FROM staged
JOIN newest USING (transaction_id)
WHERE newest.transaction_ts > staged.transaction_ts
