-- Each customer's last state, unless it is a deletion.
-- uses: profile_states
SELECT * EXCLUDE (deleted, update_id)
FROM profile_states
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT deleted
