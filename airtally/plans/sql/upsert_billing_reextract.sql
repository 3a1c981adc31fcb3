-- Staged billing with the second extract written over it.
-- uses: reextracted_month, stg_billing
SELECT *, 'kept' AS write_action FROM stg_billing ANTI JOIN reextracted_month USING (transaction_id)
UNION ALL
SELECT *, if(transaction_id IN (SELECT transaction_id FROM stg_billing), 'updated', 'inserted') FROM reextracted_month
