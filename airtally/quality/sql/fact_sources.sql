-- The fact feeds with the names of their gates and checks.
SELECT *
FROM (
    VALUES ('billing_transactions', 'src_billing', 'null_primary_ids_billing', 'duplicate_transaction_ids'),
           ('network_sessions', 'src_network_sessions', 'null_primary_ids_sessions', 'duplicate_session_ids')
) AS sources (source, source_prefix, null_check, duplicate_check)
