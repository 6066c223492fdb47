-- One row per customer record and field, with the value as text.
SELECT column_name, text
FROM (
    SELECT customer_id::VARCHAR AS customer_id, customer_name, date_of_birth, email, member_since,
           telephone, created_timestamp
    FROM raw_customers
) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
