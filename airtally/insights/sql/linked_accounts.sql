-- Every id that each id can reach over shared addresses.
WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, if(contains(email, '@'), lower(trim(email, ' ')), NULL) AS address
    FROM (SELECT customer_id, email FROM src_customers UNION SELECT customer_id, email FROM src_customer_updates)
    WHERE customer_id IS NOT NULL
), reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT reach.customer_id, there.customer_id
    FROM reach JOIN holders AS here ON here.customer_id = other JOIN holders AS there ON there.address = here.address
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
