SELECT * EXCLUDE (sent)
FROM customer_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY created_timestamp DESC, customer_name DESC, date_of_birth DESC, email DESC,
             member_since DESC, telephone DESC
)
