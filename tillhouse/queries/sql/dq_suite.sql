-- Each check has a surplus: offending rows, repeated keys, or rows beyond those of the raw table.
SELECT check_name, 'silver' AS layer, table_name, column_name,
       CASE WHEN surplus > 0 THEN 'FAIL' ELSE 'PASS' END AS status, abs(surplus) AS row_count
FROM (
    SELECT 'not_null', 'customers', 'customer_id', count(*)
    FROM silver_customers WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'addresses', 'customer_id', count(*)
    FROM silver_addresses WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'payments', 'payment_id', count(*)
    FROM silver_payments WHERE payment_id IS NULL
    UNION ALL SELECT 'not_null', 'refunds', 'refund_id', count(*)
    FROM silver_refunds WHERE refund_id IS NULL
    UNION ALL SELECT 'not_null', 'refunds', 'refund_source', count(*)
    FROM silver_refunds WHERE refund_source IS NULL
    UNION ALL SELECT 'not_null', 'orders', 'order_id', count(*)
    FROM silver_orders WHERE order_id IS NULL
    UNION ALL SELECT 'not_null', 'orders', 'order_status', count(*)
    FROM silver_orders WHERE order_status IS NULL
    UNION ALL SELECT 'no_duplicates', 'customers', 'customer_id', count(*)
    FROM (SELECT 1 FROM silver_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'no_duplicates', 'addresses', 'customer_id', count(*)
    FROM (SELECT 1 FROM silver_addresses GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'no_duplicates', 'payments', 'payment_id', count(*)
    FROM (SELECT 1 FROM silver_payments GROUP BY payment_id HAVING count(*) > 1)
    UNION ALL SELECT 'no_duplicates', 'refunds', 'refund_id', count(*)
    FROM (SELECT 1 FROM silver_refunds GROUP BY refund_id HAVING count(*) > 1)
    UNION ALL SELECT 'no_duplicates', 'orders', 'order_id,item_id', count(*)
    FROM (SELECT 1 FROM silver_orders GROUP BY order_id, item_id HAVING count(*) > 1)
    UNION ALL SELECT 'valid_values', 'payments', 'payment_status', count(*)
    FROM silver_payments WHERE payment_status NOT IN ('Success', 'Pending', 'Cancelled', 'Failed')
    UNION ALL SELECT 'row_count_reconciliation', 'customers', '*',
        count(*) - (SELECT count(customer_id) FROM raw_customers) FROM silver_customers
    UNION ALL SELECT 'row_count_reconciliation', 'payments', '*',
        count(*) - (SELECT count(*) FROM raw_payments) FROM silver_payments
    UNION ALL SELECT 'row_count_reconciliation', 'refunds', '*',
        count(*) - (SELECT count(*) FROM raw_refunds) FROM silver_refunds
) AS checks (check_name, table_name, column_name, surplus)
