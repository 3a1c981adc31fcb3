-- The verdict and control totals of each delivered file.
-- uses: delivered_lines
SELECT file_id, feed, if(bool_or(bad), 'rejected', 'loaded') AS status,
       count(*) FILTER (bad) AS bad_lines,
       min(line_no) FILTER (bad) AS first_bad_line,
       count(*) FILTER (loaded) AS row_count,
       coalesce(sum(len([field FOR field IN fields IF field = ''])) FILTER (loaded), 0)::BIGINT AS null_fields,
       coalesce(sum(measure) FILTER (loaded), 0)::DECIMAL(28, 2) AS measure_total
FROM delivered_lines
GROUP BY file_id, feed
