-- The second billing extract, staged for May 2026.
WITH src_billing_transactions AS (FROM src_billing_reextract)
SELECT * EXCLUDE (ingested_at, place)
FROM recomputed(billing_versions)
WHERE transaction_ts >= '2026-05-01 00:00:00Z' AND transaction_ts < '2026-06-01 00:00:00Z'
QUALIFY place = min(place) OVER (PARTITION BY transaction_id)
