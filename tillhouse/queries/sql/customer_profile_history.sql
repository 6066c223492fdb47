SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM (
    SELECT * EXCLUDE (created_timestamp, sent), created_timestamp AS valid_from
    FROM customer_versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, created_timestamp
        ORDER BY customer_name DESC, date_of_birth DESC, email DESC, member_since DESC, telephone DESC
    )
)
