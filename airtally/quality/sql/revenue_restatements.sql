-- Each month staged as its own window at its close and today, beside the revenue that staging keeps in it.
-- uses: billing_versions, stg_billing
WITH dated AS (
    SELECT *, utc_month(transaction_ts) AS revenue_month
    FROM billing_versions
    WHERE transaction_ts >= '2025-06-11 00:00:00Z' AND transaction_ts < '2026-06-12 00:00:00Z'
), closed AS (
    FROM dated
    WHERE utc_date(ingested_at) < revenue_month + INTERVAL 1 MONTH + INTERVAL 2 DAYS
    QUALIFY place = min(place) OVER (PARTITION BY transaction_id, revenue_month)
), today AS (
    FROM dated
    QUALIFY place = min(place) OVER (PARTITION BY transaction_id, revenue_month)
), kept AS (
    SELECT *, utc_month(transaction_ts) AS revenue_month FROM stg_billing
)
SELECT revenue_month,
       coalesce(sum(closed.amount), 0)::DECIMAL(28, 2) AS revenue_at_close,
       coalesce(sum(today.amount) FILTER (closed.amount IS NULL), 0)::DECIMAL(28, 2) AS late_revenue,
       coalesce(sum(today.amount::DECIMAL(28, 2) - closed.amount), 0)::DECIMAL(28, 2) AS corrected_revenue,
       coalesce(sum(today.amount) FILTER (kept.amount IS NULL), 0)::DECIMAL(28, 2) AS moved_out_revenue,
       coalesce(sum(kept.amount), 0)::DECIMAL(28, 2) AS final_revenue
FROM today
LEFT JOIN closed USING (transaction_id, revenue_month)
LEFT JOIN kept USING (transaction_id, revenue_month)
GROUP BY revenue_month
