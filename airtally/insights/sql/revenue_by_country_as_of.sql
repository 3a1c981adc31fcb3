-- Monthly revenue by the profile version that held at each payment.
-- uses: stg_billing, customer_profile_history
SELECT utc_month(transaction_ts) AS revenue_month, coalesce(versions.country, 'Unknown') AS country,
       sum(amount)::DECIMAL(28, 2) AS revenue, count(*) AS transactions, count(DISTINCT paid.customer_id) AS customers
FROM stg_billing AS paid
LEFT JOIN customer_profile_history AS versions
       ON versions.customer_id = paid.customer_id
      AND transaction_ts >= coalesce(valid_from, '-infinity') AND transaction_ts < coalesce(valid_to, 'infinity')
GROUP BY 1, 2
