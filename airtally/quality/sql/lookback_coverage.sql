-- What each lookback catches and misses.
-- uses: raw_facts, fact_sources
SELECT source, lookback_days,
       count(*) FILTER (delay <= lookback_days) AS caught_rows,
       count(*) FILTER (delay > lookback_days) AS missed_rows,
       coalesce(sum(measure) FILTER (delay > lookback_days), 0)::DECIMAL(28, 2) AS missed_measure
FROM (SELECT source, unnest(range(31))::INT AS lookback_days FROM fact_sources)
LEFT JOIN (SELECT *, utc_date(ingested_at) - utc_date(event_ts) AS delay FROM raw_facts WHERE in_history) USING (source)
GROUP BY source, lookback_days
