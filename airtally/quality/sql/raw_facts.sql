-- Both raw fact feeds in one shape.
-- uses: timed_billing, timed_sessions
SELECT *, record_id IS NULL OR customer_id IS NULL AS lacks_id,
       event_ts >= '2025-06-11 00:00:00Z' AND event_ts < '2026-06-12 00:00:00Z' AS in_history
FROM (
    SELECT 'billing_transactions' AS source, transaction_id AS record_id, customer_id, transaction_date AS event_time,
           event_ts, amount AS measure, false AS backwards, ingested_at
    FROM timed_billing
    UNION ALL
    SELECT 'network_sessions', session_id, customer_id, start_time,
           event_ts, data_used_mb, end_ts < event_ts, ingested_at
    FROM timed_sessions
)
