-- Runs of consecutive days with a latest version that staging lacks, and staging before and after they are run.
-- uses: timed_billing, timed_sessions, run_ranges
WITH identified AS (
    SELECT 'billing' AS source, transaction_id AS id, customer_id, event_ts, NULL AS start_time, NULL AS end_time,
           amount AS measure, ingested_at
    FROM timed_billing
    UNION ALL
    SELECT 'sessions', session_id, customer_id, event_ts, start_time, end_time, data_used_mb, ingested_at
    FROM timed_sessions
), versions AS (
    SELECT source, id, event_ts, utc_date(event_ts) AS event_date, coalesce(measure, 0) AS worth, ingested_at,
           event_ts >= '2025-06-11 00:00:00Z' AND event_ts < '2026-06-12 00:00:00Z' AS in_history,
           dense_rank() OVER (
               PARTITION BY source, id
               ORDER BY event_ts DESC, customer_id DESC, start_time DESC, end_time DESC NULLS LAST,
                        measure DESC NULLS LAST
           ) AS place
    FROM identified
    WHERE id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL
), staged AS (
    SELECT source, id, place AS staged_place, worth AS staged_worth
    FROM versions JOIN run_ranges ON event_ts >= range_start AND event_ts < window_end AND ingested_at < started_at
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY started_at DESC, run_id DESC, place) = 1
), due AS (
    SELECT DISTINCT event_date
    FROM versions LEFT JOIN staged USING (source, id)
    WHERE in_history
    QUALIFY place = min(place) OVER (PARTITION BY source, id) AND coalesce(place < staged_place, true)
), windows AS (
    SELECT event_date, first_day, max(event_date) OVER (PARTITION BY first_day) AS last_day
    FROM due
    ASOF JOIN (SELECT event_date AS first_day FROM due WHERE event_date - 1 NOT IN (FROM due))
        ON event_date >= first_day
), rewritten AS (
    FROM versions JOIN windows USING (event_date) LEFT JOIN staged USING (source, id)
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY first_day DESC, place) = 1
)
SELECT timezone('UTC', first_day::TIMESTAMP) AS window_start, timezone('UTC', (last_day + 1)::TIMESTAMP) AS window_end,
       count(*) - count(staged_place) AS added_rows, count(staged_place) AS changed_rows,
       sum(if(source = 'billing', worth - coalesce(staged_worth, 0), 0))::DECIMAL(28, 2) AS recovered_revenue,
       sum(if(source = 'sessions', worth - coalesce(staged_worth, 0), 0))::DECIMAL(28, 2) AS recovered_data_mb
FROM rewritten
WHERE place IS DISTINCT FROM staged_place
GROUP BY first_day, last_day
