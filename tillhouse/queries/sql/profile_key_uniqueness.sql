SELECT count(customer_id) AS total_records, count(DISTINCT customer_id) AS unique_customer_ids
FROM raw_customers
