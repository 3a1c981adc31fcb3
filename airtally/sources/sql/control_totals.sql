-- Rows, nulls, empty strings, characters and the summed measure of each feed.
WITH records (table_name, texts, measure, has_measure) AS (
    SELECT 'src_billing_transactions', [transaction_id, customer_id, currency, transaction_date], amount, true
    FROM src_billing_transactions
    UNION ALL
    SELECT 'src_network_sessions', [session_id, customer_id, start_time, end_time], data_used_mb, true
    FROM src_network_sessions
    UNION ALL
    SELECT 'src_customers', [customer_id, name, email, country, created_at], NULL, false
    FROM src_customers
)
SELECT table_name, count(texts) AS row_count,
       coalesce(sum(len(texts) - list_count(texts) + (has_measure AND measure IS NULL)::INT), 0)::BIGINT AS null_fields,
       coalesce(sum(len([text FOR text IN texts IF text = ''])), 0)::BIGINT AS empty_fields,
       coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS text_chars,
       coalesce(sum(measure), 0)::DECIMAL(28, 2) AS measure_total
FROM (VALUES ('src_billing_transactions'), ('src_network_sessions'), ('src_customers')) AS tables (table_name)
LEFT JOIN records USING (table_name)
GROUP BY table_name
