-- The rows of both fact feeds as quarantine would hold them.
-- uses: timed_billing, timed_sessions
SELECT 'billing_transactions' AS source, transaction_id AS record_id, customer_id, transaction_date AS event_time,
       '{' || concat_ws(',', json_text(transaction_id), json_text(customer_id), json_number(amount),
                        json_text(currency), json_text(transaction_date)) || '}' AS record_json,
       event_ts
FROM timed_billing
UNION ALL
SELECT 'network_sessions', session_id, customer_id, start_time,
       '{' || concat_ws(',', json_text(session_id), json_text(customer_id), json_text(start_time),
                        json_text(end_time), json_number(data_used_mb)) || '}',
       event_ts
FROM timed_sessions
