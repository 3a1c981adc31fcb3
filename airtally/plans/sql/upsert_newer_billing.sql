-- Staged billing with those rows of the second extract that did not land before the stored ones.
-- uses: billing_versions
WITH stored AS (
    FROM billing_versions
    WHERE transaction_ts >= '2025-06-11 00:00:00Z' AND transaction_ts < '2026-06-12 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place) = 1
), batch AS (
    WITH src_billing_transactions AS (FROM src_billing_reextract)
    FROM recomputed(billing_versions)
    WHERE transaction_ts >= '2026-05-01 00:00:00Z' AND transaction_ts < '2026-06-01 00:00:00Z'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place) = 1
), written AS (
    SELECT batch.*, if(stored.transaction_id IS NULL, 'inserted', 'updated') AS write_action
    FROM batch LEFT JOIN stored ON stored.transaction_id = batch.transaction_id
    WHERE stored.transaction_id IS NULL
        OR (batch.ingested_at, batch.transaction_ts) >= (stored.ingested_at, stored.transaction_ts)
)
SELECT * EXCLUDE (ingested_at, place)
FROM (FROM written UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN written USING (transaction_id))
