-- Each run with the start of the range that it reads.
SELECT *, coalesce(lookback_start, window_start - to_hours(24 * lookback_days)) AS range_start
FROM load_runs
