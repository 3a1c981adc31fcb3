-- What each column of each feed holds.
-- uses: raw_values, timed_sessions
WITH feeds (table_name, names) AS (
    VALUES ('src_billing_transactions', ['transaction_id', 'customer_id', 'amount', 'currency', 'transaction_date']),
           ('src_network_sessions', ['session_id', 'customer_id', 'start_time', 'end_time', 'data_used_mb']),
           ('src_customers', ['customer_id', 'name', 'email', 'country', 'created_at'])
)
SELECT table_name, column_name, count(is_time) AS row_count, count(is_time) - count(field) AS null_count,
       count(DISTINCT field) AS distinct_values,
       if(column_name = id_column, count(field) - count(DISTINCT field), NULL) AS surplus_ids,
       if(column_name IN ('transaction_date', 'start_time', 'end_time', 'created_at'),
          count(field) - count(instant), NULL)
           AS unreadable,
       min(instant) AS min_time, max(instant) AS max_time,
       if(column_name = 'end_time', (SELECT count(*) FROM timed_sessions WHERE end_ts < event_ts), NULL)
           AS backwards_rows
FROM (SELECT table_name, names[1] AS id_column, unnest(names) AS column_name FROM feeds)
LEFT JOIN raw_values USING (table_name, column_name)
GROUP BY table_name, column_name, id_column
