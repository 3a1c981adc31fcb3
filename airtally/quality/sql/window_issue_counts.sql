-- How much the four checks find in the history.
-- uses: quarantine_null_ids, quarantine_invalid_session_times
-- uses: quarantine_duplicate_transactions, quarantine_duplicate_sessions
SELECT * EXCLUDE (copies), null_id_rows + invalid_time_rows + copies AS captured_rows
FROM (
    SELECT (SELECT count(*) FROM quarantine_null_ids) AS null_id_rows,
           (SELECT count(DISTINCT transaction_id) FROM quarantine_duplicate_transactions) AS duplicate_transaction_ids,
           (SELECT count(DISTINCT session_id) FROM quarantine_duplicate_sessions) AS duplicate_session_ids,
           (SELECT count(*) FROM quarantine_invalid_session_times) AS invalid_time_rows,
           (SELECT count(*) FROM quarantine_duplicate_transactions)
               + (SELECT count(*) FROM quarantine_duplicate_sessions) AS copies
)
