-- Each delivered line with its fields as written, and whether it is bad or loaded.
WITH matched AS (
    SELECT *, line_no <> 1 AS is_record,
           regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){4}') AS well_formed,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM feed_file_lines
), measured AS (
    SELECT *, nullif(fields[CASE feed WHEN 'billing_transactions' THEN 3 WHEN 'network_sessions' THEN 5 END], '')
                  AS written,
           regexp_replace(written, '^"(.*)"$', '\1') AS number,
           TRY_CAST(if(regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+) *'), number, NULL) AS DECIMAL(18, 2))
               AS measure,
           is_record AND (NOT well_formed OR (written IS NOT NULL AND measure IS NULL)) AS bad
    FROM matched
)
SELECT *, is_record AND NOT bool_or(bad) OVER (PARTITION BY file_id, feed) AS loaded FROM measured
