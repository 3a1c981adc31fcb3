-- Defects per fact feed and day of landing.
-- uses: raw_facts
SELECT source, utc_date(ingested_at) AS ingest_date, count(*) AS row_count,
       count(*) FILTER (lacks_id) AS null_id_rows,
       count(*) FILTER (measure IS NULL) AS null_measure_rows,
       count(*) FILTER (event_ts IS NULL) AS no_time_rows,
       count(*) FILTER (backwards) AS backwards_rows,
       count(record_id) FILTER (copy_no > 1) AS surplus_rows
FROM (SELECT *, row_number() OVER (PARTITION BY source, record_id ORDER BY ingested_at) AS copy_no FROM raw_facts)
GROUP BY ALL
