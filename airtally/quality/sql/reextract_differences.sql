-- Staged billing before and after May 2026 is replaced, where the two differ.
-- uses: replace_billing_window
SELECT transaction_id,
       CASE
           WHEN fresh.amount IS NULL THEN 'voided'
           WHEN was.amount IS NULL THEN 'new'
           WHEN utc_month(old_ts) <> utc_month(new_ts) THEN 'moved_in'
           WHEN was.customer_id <> fresh.customer_id THEN 'owner_changed'
           WHEN was.amount <> fresh.amount THEN 'amount_changed'
           WHEN old_ts <> new_ts THEN 'time_changed'
       END AS change,
       was.customer_id AS old_customer_id, fresh.customer_id AS new_customer_id,
       (coalesce(fresh.amount, 0) - coalesce(was.amount, 0))::DECIMAL(18, 2) AS revenue_delta
FROM (SELECT *, transaction_ts AS old_ts FROM stg_billing) AS was
FULL JOIN (SELECT *, transaction_ts AS new_ts FROM replace_billing_window) AS fresh USING (transaction_id)
WHERE change IS NOT NULL
