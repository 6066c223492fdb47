SELECT table_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'orders', customer_id FROM silver_orders
    UNION ALL SELECT 'payments', customer_id FROM silver_payments
    UNION ALL SELECT 'addresses', customer_id FROM silver_addresses
    UNION ALL SELECT 'memberships', try_cast(customer_id AS BIGINT) FROM silver_memberships
) AS used (table_name, missing_id)
ANTI JOIN silver_customers ON customer_id = missing_id
WHERE missing_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'refunds', payment_id, count(*)
FROM silver_refunds
ANTI JOIN silver_payments USING (payment_id)
WHERE payment_id IS NOT NULL
GROUP BY ALL
