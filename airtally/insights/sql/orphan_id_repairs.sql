-- Orphans that match one customer apart from padding.
-- uses: orphan_customers
SELECT orphan.customer_id, any_value(known.customer_id) AS likely_customer_id, total_revenue, total_data_used_mb
FROM orphan_customers AS orphan
JOIN stg_customers AS known
  ON nullif(ltrim(trim(orphan.customer_id, ' '), '0'), '') = ltrim(trim(known.customer_id, ' '), '0')
GROUP BY ALL
HAVING count(*) = 1
