-- Empty text loads as null.
SELECT payment_id, customer_id, payment_date AT TIME ZONE 'UTC' AS payment_date,
       nullif(payment_status, '') AS payment_status, nullif(payment_method, '') AS payment_method
FROM raw_payments
