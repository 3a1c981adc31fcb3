-- Deliveries after which none came for more than six hours, as seen on 12 June 2026.
-- uses: raw_facts
SELECT source, ingested_at AS silent_from,
       lead(ingested_at) OVER (PARTITION BY source ORDER BY ingested_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, TIMESTAMPTZ '2026-06-12 00:00:00Z')) - epoch_us(silent_from)) // 1000000
           AS silent_sec
FROM raw_facts
WHERE ingested_at < '2026-06-12 00:00:00Z'
QUALIFY silent_sec > 21600
