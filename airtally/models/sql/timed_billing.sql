-- Raw billing with its event time as an instant.
SELECT *, parse_time(transaction_date) AS event_ts
FROM src_billing_transactions
