-- The null ids that block each run, and the bookmark after it.
-- uses: raw_facts, run_ranges
WITH counts AS (
    SELECT run_id, started_at, window_end,
           count(*) FILTER (source = 'billing_transactions') AS null_billing,
           count(*) FILTER (source = 'network_sessions') AS null_sessions,
           (SELECT count(*) FROM src_customers AS c WHERE c.customer_id IS NULL AND c.ingested_at < started_at)
               AS null_customers
    FROM run_ranges
    LEFT JOIN (FROM raw_facts WHERE lacks_id)
           ON event_ts >= range_start AND event_ts < window_end AND ingested_at < started_at
    GROUP BY run_id, started_at, window_end
)
SELECT run_id, null_billing, null_sessions, null_customers,
       null_billing + null_sessions + null_customers = 0 AS passed,
       max(if(passed, window_end, NULL)) OVER (ORDER BY started_at, run_id) AS loaded_until
FROM counts
