-- Every identified customer row, lightly cleaned.
SELECT customer_id, title_case(name) AS name, lower(email) AS email, coalesce(country, 'Nigeria') AS country,
       parse_time(created_at) AS created_at, count(*) OVER (PARTITION BY customer_id) > 1 AS key_violation
FROM src_customers
WHERE customer_id IS NOT NULL
