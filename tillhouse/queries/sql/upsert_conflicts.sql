SELECT payment_id, count(*) AS batch_rows,
       count(DISTINCT (customer_id, payment_date, payment_status, payment_method))
           AS distinct_versions
FROM raw_payments
WHERE landed_on >= DATE '2025-01-01'
    AND payment_id IN (SELECT payment_id FROM raw_payments WHERE landed_on < DATE '2025-01-01')
GROUP BY payment_id
HAVING batch_rows > 1
