-- All rows of the transaction ids that have several in the history.
-- uses: timed_billing
SELECT 'billing_transactions' AS source, * EXCLUDE (ingested_at, event_ts)
FROM timed_billing
QUALIFY count(transaction_id) FILTER (event_ts >= '2025-06-11 00:00:00Z' AND event_ts < '2026-06-12 00:00:00Z')
    OVER (PARTITION BY transaction_id) > 1
