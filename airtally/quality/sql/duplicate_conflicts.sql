-- How the copies of each repeated id differ.
WITH records (source, record_id, owner, substance, notation) AS (
    SELECT 'billing_transactions', transaction_id, [customer_id], [amount::VARCHAR], [currency, transaction_date]
    FROM src_billing_transactions
    UNION ALL
    SELECT 'network_sessions', session_id, [customer_id], [data_used_mb::VARCHAR], [start_time, end_time]
    FROM src_network_sessions
    UNION ALL
    SELECT 'customers', customer_id, [customer_id], [name, email, country], [created_at]
    FROM src_customers
)
SELECT source, record_id, count(*) AS copies, count(DISTINCT owner || substance || notation) AS versions,
       CASE
           WHEN versions = 1 THEN 'exact_copy'
           WHEN count(DISTINCT owner) > 1 THEN 'owner_changed'
           WHEN count(DISTINCT substance) > 1 THEN 'value_changed'
           ELSE 'other'
       END AS kind
FROM records
GROUP BY source, record_id
HAVING count(record_id) > 1
