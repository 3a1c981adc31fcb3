-- The customers with at least 0.2% of a raw fact feed's identified rows.
-- uses: raw_facts
SELECT source, customer_id, count(*) AS approx_rows, (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS feed_rows
FROM raw_facts
WHERE customer_id IS NOT NULL
GROUP BY source, customer_id
QUALIFY 500 * approx_rows >= feed_rows
