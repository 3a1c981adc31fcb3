-- Unreadable raw times, and staged rows without an end or a name.
-- uses: raw_values, stg_sessions, stg_customers
SELECT table_name, record_id, column_name, 'unreadable_time' AS rule, field AS bad_value
FROM raw_values
WHERE is_time AND field IS NOT NULL AND instant IS NULL
UNION ALL
SELECT 'stg_sessions', session_id, 'end_ts', 'not_null', NULL FROM stg_sessions WHERE end_ts IS NULL
UNION ALL
SELECT 'stg_customers', customer_id, 'customer_name', 'not_null', NULL FROM stg_customers WHERE customer_name IS NULL
