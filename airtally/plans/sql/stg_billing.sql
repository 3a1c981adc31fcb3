-- The latest version of each transaction in the history.
-- uses: billing_versions
SELECT * EXCLUDE (ingested_at, place)
FROM billing_versions
WHERE transaction_ts >= '2025-06-11 00:00:00Z' AND transaction_ts < '2026-06-12 00:00:00Z'
QUALIFY place = min(place) OVER (PARTITION BY transaction_id)
