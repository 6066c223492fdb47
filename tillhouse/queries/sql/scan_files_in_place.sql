SELECT scope, customer_id, customer_name, email, created_timestamp
FROM raw_customers
JOIN (
    VALUES ('file', 'customers_2024_10.json'), ('glob', 'customers_2024_*.json'), ('folder', '*')
) AS scopes (scope, pattern) ON source_file GLOB pattern
