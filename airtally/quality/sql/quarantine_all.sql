-- Facts of any time with a null or repeated id.
-- uses: raw_records
SELECT source, 'null_id' AS rule, * EXCLUDE (source, event_ts)
FROM raw_records
WHERE record_id IS NULL OR customer_id IS NULL
UNION ALL
SELECT source, 'duplicate_id', * EXCLUDE (source, event_ts)
FROM raw_records
QUALIFY count(record_id) OVER (PARTITION BY source, record_id) > 1
