-- The staged customers and every cleaned change. Staged rows have no updated_at.
-- uses: stg_customers
SELECT *, false AS deleted, NULL::TIMESTAMPTZ AS updated_at, NULL::BIGINT AS update_id
FROM stg_customers
UNION ALL
SELECT customer_id, title_case(trimmed_name), lower(trim(email, ' ')),
       coalesce(nullif(trim(country, ' '), ''), 'Nigeria'), parse_time(created_at),
       change_type = 'delete', updated_at, update_id
FROM (SELECT *, trim(name, ' ') AS trimmed_name FROM src_customer_updates WHERE customer_id IS NOT NULL)
