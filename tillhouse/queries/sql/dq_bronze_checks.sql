SELECT check_name, 'bronze' AS layer, table_name, column_name,
       CASE WHEN row_count > 0 THEN 'FAIL' ELSE 'PASS' END AS status, row_count
FROM (
    SELECT 'not_null', 'customers', 'customer_id', count(*)
    FROM raw_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'addresses', 'customer_id', count(*)
    FROM raw_addresses WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'payments', 'payment_id', count(*)
    FROM raw_payments WHERE payment_id IS NULL
    UNION ALL SELECT 'not_null', 'refunds', 'refund_id', count(*)
    FROM raw_refunds WHERE refund_id IS NULL
    UNION ALL SELECT 'no_duplicates', 'customers', 'customer_id', count(*)
    FROM (SELECT 1 FROM raw_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'no_duplicates', 'addresses', 'customer_id,address_type', count(*)
    FROM (SELECT 1 FROM raw_addresses GROUP BY customer_id, address_type HAVING count(*) > 1)
    UNION ALL SELECT 'no_duplicates', 'payments', 'payment_id', count(*)
    FROM (SELECT 1 FROM raw_payments GROUP BY payment_id HAVING count(*) > 1)
    UNION ALL SELECT 'no_duplicates', 'refunds', 'refund_id', count(*)
    FROM (SELECT 1 FROM raw_refunds GROUP BY refund_id HAVING count(*) > 1)
    UNION ALL SELECT 'valid_values', 'payments', 'payment_status', count(*)
    FROM raw_payments WHERE payment_status NOT IN ('1', '2', '3', '4')
    UNION ALL SELECT 'valid_values', 'addresses', 'address_type', count(*)
    FROM raw_addresses WHERE address_type NOT IN ('shipping', 'billing')
    UNION ALL SELECT 'valid_values', 'orders', 'order_status', count(*)
    FROM order_lines
    WHERE order_status NOT IN ('Delivered', 'Shipped', 'Returned', 'Cancelled', 'Pending')
) AS checks (check_name, table_name, column_name, row_count)
