-- The outcome of every raw fact row.
-- uses: raw_facts, fact_sources, billing_versions, session_versions, stg_customers
WITH versions (source, record_id, customer_id, event_ts, measure, place) AS (
    SELECT 'billing_transactions', transaction_id, customer_id, transaction_ts, amount, place FROM billing_versions
    UNION ALL
    SELECT 'network_sessions', session_id, customer_id, start_ts, data_used_mb, place FROM session_versions
), outcomes AS (
    SELECT source, measure,
           if(event_ts IS NULL, 'no_time', if(in_history, 'null_id', 'outside_window')) AS outcome
    FROM raw_facts
    WHERE event_ts IS NULL OR NOT in_history OR lacks_id
    UNION ALL
    SELECT source, measure,
           CASE
               WHEN place > min(place) OVER (PARTITION BY source, record_id) THEN 'superseded'
               WHEN customer_id IN (SELECT customer_id FROM stg_customers) THEN 'published'
               ELSE 'orphan'
           END
    FROM versions
    WHERE event_ts >= '2025-06-11 00:00:00Z' AND event_ts < '2026-06-12 00:00:00Z'
)
SELECT source, outcome, count(outcomes.source) AS row_count, coalesce(sum(measure), 0)::DECIMAL(28, 2) AS measure_total
FROM (
    SELECT source, unnest(['no_time', 'outside_window', 'null_id', 'superseded', 'orphan', 'published']) AS outcome
    FROM fact_sources
)
LEFT JOIN outcomes USING (source, outcome)
GROUP BY source, outcome
