-- Staged billing with May 2026 replaced by the second extract.
-- uses: reextracted_month, stg_billing
SELECT *
FROM stg_billing ANTI JOIN reextracted_month USING (transaction_id)
WHERE utc_month(transaction_ts) <> DATE '2026-05-01'
UNION ALL
SELECT * FROM reextracted_month
