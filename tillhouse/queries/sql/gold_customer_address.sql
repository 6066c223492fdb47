SELECT * EXCLUDE (member_since, created_timestamp)
FROM silver_customers
JOIN silver_addresses USING (customer_id)
