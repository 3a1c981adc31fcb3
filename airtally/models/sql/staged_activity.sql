-- Staged transactions and sessions as one series.
-- uses: stg_billing, stg_sessions
SELECT customer_id, transaction_ts AS event_ts, amount, NULL AS data_used_mb FROM stg_billing
UNION ALL
SELECT customer_id, start_ts, NULL, data_used_mb FROM stg_sessions
