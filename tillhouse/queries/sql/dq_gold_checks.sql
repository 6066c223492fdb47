-- Each check has a surplus: offending rows, repeated keys, or rows beyond those of Silver.
SELECT check_name, 'gold' AS layer, table_name, column_name,
       CASE WHEN surplus > 0 THEN 'FAIL' ELSE 'PASS' END AS status, abs(surplus) AS row_count
FROM (
    SELECT 'not_null', 'customer_address', 'customer_id', count(*)
    FROM gold_customer_address WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'order_summary_monthly', 'customer_id', count(*)
    FROM gold_order_summary_monthly WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'order_summary_monthly', 'transaction_month', count(*)
    FROM gold_order_summary_monthly WHERE transaction_month IS NULL
    UNION ALL SELECT 'no_duplicates', 'customer_address', 'customer_id', count(*)
    FROM (SELECT 1 FROM gold_customer_address GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'no_duplicates', 'order_summary_monthly', 'customer_id,transaction_month', count(*)
    FROM (
        SELECT 1 FROM gold_order_summary_monthly
        GROUP BY customer_id, transaction_month HAVING count(*) > 1
    )
    UNION ALL SELECT 'row_count_reconciliation', 'customer_address', '*',
        count(*) - (SELECT count(*) FROM silver_customers) FROM gold_customer_address
    UNION ALL SELECT 'row_count_reconciliation', 'order_summary_monthly', '*',
        count(*) - (SELECT count(*) FROM silver_orders) FROM gold_order_summary_monthly
) AS checks (check_name, table_name, column_name, surplus)
