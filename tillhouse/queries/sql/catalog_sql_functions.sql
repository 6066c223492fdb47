SELECT payments.customer_id, payment_status, full_name, count(*) AS payment_rows
FROM udf_payment_status AS payments
LEFT JOIN silver_customers AS customers ON customers.customer_id = payments.customer_id
LEFT JOIN (SELECT DISTINCT customer_name, full_name FROM udf_full_name) USING (customer_name)
GROUP BY ALL
