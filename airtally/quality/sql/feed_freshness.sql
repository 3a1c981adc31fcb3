-- The newest delivery and event that each run sees.
-- uses: raw_facts
WITH deliveries AS (
    SELECT source, ingested_at, max(event_ts) FILTER (event_ts <= ingested_at) AS event_ts FROM raw_facts GROUP BY 1, 2
), newest AS (
    SELECT run_id, runs.source, max(ingested_at) AS latest_ingested_at, max(event_ts) AS latest_event_ts,
           (epoch_us(started_at) - epoch_us(latest_ingested_at)) // 1000000 AS ingest_lag_sec,
           (epoch_us(started_at) - epoch_us(latest_event_ts)) // 1000000 AS event_lag_sec
    FROM (SELECT *, unnest(['billing_transactions', 'network_sessions']) AS source FROM load_runs) AS runs
    LEFT JOIN deliveries ON deliveries.source = runs.source AND ingested_at < started_at
    GROUP BY run_id, runs.source, started_at
)
SELECT *, coalesce(ingest_lag_sec > 21600 OR event_lag_sec > 21600, true) AS stale FROM newest
