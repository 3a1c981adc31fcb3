-- Every identified raw transaction, cleaned. Among any rows of one id, the one with the least place is staged.
-- uses: timed_billing
SELECT transaction_id, customer_id, coalesce(amount, 0)::DECIMAL(18, 2) AS amount, event_ts AS transaction_ts,
       ingested_at,
       row_number() OVER (
           PARTITION BY transaction_id
           ORDER BY event_ts DESC, customer_id DESC, raw.amount DESC NULLS LAST, ingested_at
       ) AS place
FROM timed_billing AS raw
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL
