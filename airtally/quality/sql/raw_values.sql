-- Every field of the three feeds as text, with its instant if it is a time.
SELECT *, column_name IN ('transaction_date', 'start_time', 'end_time', 'created_at') AS is_time,
       if(is_time, parse_time(field), NULL) AS instant
FROM (
    FROM (
        SELECT 'src_billing_transactions' AS table_name, transaction_id AS record_id,
               COLUMNS(* EXCLUDE (ingested_at))::VARCHAR
        FROM src_billing_transactions
    ) UNPIVOT INCLUDE NULLS (field FOR column_name IN (transaction_id, customer_id, amount, currency, transaction_date))
    UNION ALL
    FROM (
        SELECT 'src_network_sessions' AS table_name, session_id AS record_id, COLUMNS(* EXCLUDE (ingested_at))::VARCHAR
        FROM src_network_sessions
    ) UNPIVOT INCLUDE NULLS (field FOR column_name IN (session_id, customer_id, start_time, end_time, data_used_mb))
    UNION ALL
    FROM (
        SELECT 'src_customers' AS table_name, customer_id AS record_id, * EXCLUDE (ingested_at) FROM src_customers
    ) UNPIVOT INCLUDE NULLS (field FOR column_name IN (customer_id, name, email, country, created_at))
)
