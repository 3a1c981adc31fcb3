-- Every session cut into its hours.
-- uses: session_intervals
WITH pieces AS (
    SELECT hour_no, greatest(opens, hour_no * 3600) AS piece_start, least(closes, hour_no * 3600 + 3600) AS piece_end,
           data_used_mb / session_duration_sec AS mb_per_sec
    FROM (SELECT *, unnest(generate_series(opens // 3600, (closes - 1) // 3600)) AS hour_no FROM session_intervals)
    WHERE to_timestamp(hour_no * 3600) < '2026-06-12 00:00:00Z'
), levels AS (
    SELECT hour_no, sum(step) OVER (PARTITION BY hour_no ORDER BY moment) AS concurrent
    FROM (SELECT hour_no, unnest([piece_start, piece_end]) AS moment, unnest([1, -1]) AS step FROM pieces)
)
SELECT to_timestamp(hour_no * 3600) AS hour_start, count(*) AS open_sessions,
       sum(piece_end - piece_start)::BIGINT AS busy_seconds, any_value(peak)::BIGINT AS peak_concurrent,
       sum((piece_end - piece_start) * mb_per_sec) AS data_mb
FROM pieces JOIN (SELECT hour_no, max(concurrent) AS peak FROM levels GROUP BY hour_no) USING (hour_no)
GROUP BY hour_no
