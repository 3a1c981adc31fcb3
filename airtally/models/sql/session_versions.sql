-- Every identified raw session, cleaned. Among any rows of one id, the one with the least place is staged.
-- uses: timed_sessions
SELECT session_id, customer_id, event_ts AS start_ts, end_ts,
       TRY_CAST(left(trim(start_time, ' '), 10) AS DATE) AS session_date,
       coalesce(data_used_mb, 0)::DECIMAL(18, 2) AS data_used_mb,
       CASE WHEN end_ts > event_ts THEN (epoch_us(end_ts) - epoch_us(event_ts) + 500000) // 1000000 ELSE 0 END
           AS session_duration_sec,
       raw.data_used_mb AS reported_mb, ingested_at,
       row_number() OVER (
           PARTITION BY session_id
           ORDER BY event_ts DESC, customer_id DESC, start_time DESC, end_time DESC NULLS LAST,
                    raw.data_used_mb DESC NULLS LAST
       ) AS place
FROM timed_sessions AS raw
WHERE session_id IS NOT NULL AND customer_id IS NOT NULL AND event_ts IS NOT NULL
