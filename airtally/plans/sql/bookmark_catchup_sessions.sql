-- What three bookmarked loads leave: each id's last write, unless a later load cleared the range that it lies in.
-- uses: session_versions
WITH loads (loaded_on, range_start, range_end) AS (
    VALUES (DATE '2026-04-30', TIMESTAMPTZ '1969-12-29 00:00:00Z', TIMESTAMPTZ '2026-05-01 00:00:00Z'),
           (DATE '2026-05-01', TIMESTAMPTZ '2026-04-27 00:00:00Z', TIMESTAMPTZ '2026-05-02 00:00:00Z'),
           (DATE '2026-06-11', TIMESTAMPTZ '2026-04-28 00:00:00Z', TIMESTAMPTZ '2026-06-12 00:00:00Z')
), last_writes AS (
    SELECT * EXCLUDE (reported_mb, ingested_at, place, range_start, range_end)
    FROM session_versions
    JOIN loads ON start_ts >= range_start AND start_ts < range_end AND ingested_at < range_end + INTERVAL 6 HOURS
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY loaded_on DESC, place) = 1
)
SELECT *
FROM last_writes
ANTI JOIN loads ON loads.loaded_on > last_writes.loaded_on AND start_ts >= range_start AND start_ts < range_end
