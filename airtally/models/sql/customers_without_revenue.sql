-- Customers without a staged transaction.
-- uses: stg_customers, stg_billing
SELECT * FROM stg_customers ANTI JOIN stg_billing USING (customer_id)
