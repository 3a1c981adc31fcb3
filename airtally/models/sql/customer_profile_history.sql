-- Dated versions of each profile.
-- uses: profile_states
WITH timeline AS (
    SELECT *, if(deleted, NULL, (customer_name, email, country, customer_since)) AS profile
    FROM profile_states
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT *
    FROM timeline
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
), spans AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST) AS valid_to
    FROM changes
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST) AS version_no,
       customer_name, email, country, customer_since, updated_at AS valid_from, valid_to
FROM spans
WHERE NOT deleted
