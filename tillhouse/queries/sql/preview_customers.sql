SELECT (row_number() OVER (
           ORDER BY customer_id, customer_name, date_of_birth, email, member_since, telephone,
                    created_timestamp
       ))::INTEGER AS row_position,
       * EXCLUDE (extra_fields, source_file, landed_on)
FROM raw_customers
QUALIFY row_position <= 5
