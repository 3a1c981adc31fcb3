-- Each transaction as the last run that read it chose it.
-- uses: billing_versions, run_ranges
SELECT transaction_id, customer_id, amount, transaction_ts, run_id
FROM billing_versions
JOIN run_ranges ON transaction_ts >= range_start AND transaction_ts < window_end AND ingested_at < started_at
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY started_at DESC, run_id DESC, place) = 1
