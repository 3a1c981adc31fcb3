-- The four whole-table checks.
-- uses: raw_facts, fact_sources
SELECT *, DATE '2026-06-11' AS check_date, if(issue_count = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT unnest([null_check, duplicate_check]) AS check_name, 'src_' || source AS source_table,
           unnest([count(*) FILTER (lacks_id), count(record_id) - count(DISTINCT record_id)]) AS issue_count
    FROM fact_sources LEFT JOIN raw_facts USING (source)
    GROUP BY source, null_check, duplicate_check
)
