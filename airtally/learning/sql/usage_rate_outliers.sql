-- Ten passes that each remove the rates beyond three deviations of what is left.
-- uses: session_buckets
WITH RECURSIVE passes AS (
    SELECT session_id, customer_id, session_bucket, data_used_mb / session_duration_sec AS mb_per_sec,
           0 AS pass_no, false AS removed
    FROM stg_sessions JOIN session_buckets USING (session_id, customer_id)
    WHERE data_used_mb > 0 AND session_duration_sec > 0
    UNION ALL
    SELECT session_id, customer_id, session_bucket, mb_per_sec, pass_no + 1,
           stddev_pop(ln(mb_per_sec)) OVER bucket >= 1e-9
           AND abs(ln(mb_per_sec) - avg(ln(mb_per_sec)) OVER bucket) > 3 * stddev_pop(ln(mb_per_sec)) OVER bucket
    FROM passes
    WHERE NOT removed AND pass_no < 10
    WINDOW bucket AS (PARTITION BY session_bucket)
)
SELECT * EXCLUDE (pass_no, removed), pass_no AS removed_in_round FROM passes WHERE removed
