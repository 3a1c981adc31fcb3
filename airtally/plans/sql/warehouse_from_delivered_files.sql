-- The tables' sizes when the records of the good delivered files are the raw tables.
-- uses: delivered_lines
WITH records AS (
    SELECT feed, measure,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, '')) FOR field IN fields] AS texts
    FROM delivered_lines
    WHERE loaded
), src_billing_transactions (transaction_id, customer_id, amount, currency, transaction_date, ingested_at) AS (
    SELECT texts[1], texts[2], measure, texts[4], texts[5], now() FROM records WHERE feed = 'billing_transactions'
), src_network_sessions (session_id, customer_id, start_time, end_time, data_used_mb, ingested_at) AS (
    SELECT texts[1], texts[2], texts[3], texts[4], measure, now() FROM records WHERE feed = 'network_sessions'
), src_customers (customer_id, name, email, country, created_at, ingested_at) AS (
    SELECT texts[1], texts[2], texts[3], texts[4], texts[5], now() FROM records WHERE feed = 'customers'
)
SELECT * FROM recomputed(sizes_after_delivery_run)
