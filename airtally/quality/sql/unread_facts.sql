-- Loadable facts of the history that no run read.
-- uses: raw_facts, run_ranges
SELECT *
FROM raw_facts
ANTI JOIN run_ranges ON event_ts >= range_start AND event_ts < window_end AND ingested_at < started_at
WHERE in_history AND NOT lacks_id
