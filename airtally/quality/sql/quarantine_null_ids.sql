-- Facts of the history that lack an id, and all customers that do.
-- uses: raw_records
SELECT * EXCLUDE (event_ts)
FROM raw_records
WHERE (record_id IS NULL OR customer_id IS NULL)
  AND event_ts >= '2025-06-11 00:00:00Z' AND event_ts < '2026-06-12 00:00:00Z'
UNION ALL
SELECT 'customers', customer_id, customer_id, created_at,
       '{' || concat_ws(',', json_text(customer_id), json_text(name), json_text(email), json_text(country),
                        json_text(created_at)) || '}'
FROM src_customers
WHERE customer_id IS NULL
