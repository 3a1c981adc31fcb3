-- Each gate's verdict on each day, over the rows that had landed by its end.
-- uses: daily_quality_trend, fact_sources
WITH gates AS (
    SELECT *, unnest(generate_series(DATE '2025-06-11', DATE '2026-06-11', INTERVAL 1 DAY))::DATE AS run_date
    FROM fact_sources
), counts AS (
    SELECT gates.*, coalesce(sum(null_id_rows), 0) AS nulls_found, coalesce(sum(surplus_rows), 0) AS surplus
    FROM gates LEFT JOIN daily_quality_trend AS days ON days.source = gates.source AND ingest_date <= run_date
    GROUP BY ALL
)
SELECT run_date, source_prefix, nulls_found + surplus = 0 AS passed,
       nullif(concat_ws(
           ', ',
           duplicate_check || ' (' || nullif(surplus, 0) || ')',
           null_check || ' (' || nullif(nulls_found, 0) || ')'
       ), '') AS failures
FROM counts
