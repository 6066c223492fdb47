SELECT payment_id, customer_id,
       CASE try_cast(regexp_extract(payment_status, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
           WHEN 1 THEN 'Success' WHEN 2 THEN 'Pending' WHEN 3 THEN 'Cancelled' WHEN 4 THEN 'Failed'
       END AS payment_status
FROM raw_payments
