-- The customer table from the rows that landed before June 2026.
WITH src_billing_transactions AS (FROM src_billing_transactions WHERE ingested_at < '2026-06-01 00:00:00Z'),
     src_network_sessions AS (FROM src_network_sessions WHERE ingested_at < '2026-06-01 00:00:00Z'),
     src_customers AS (FROM src_customers WHERE ingested_at < '2026-06-01 00:00:00Z')
SELECT * FROM recomputed(user_analytics)
