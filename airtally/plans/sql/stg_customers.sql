-- One cleaned profile per customer.
SELECT customer_id, title_case(trimmed_name) AS customer_name, lower(trim(email, ' ')) AS email,
       coalesce(nullif(trim(country, ' '), ''), 'Nigeria') AS country, customer_since
FROM (
    SELECT *, trim(name, ' ') AS trimmed_name, parse_time(created_at) AS customer_since
    FROM src_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_since DESC NULLS FIRST, name DESC NULLS LAST, email DESC NULLS LAST, country DESC NULLS LAST
    ) = 1
)
