-- An empty refund reason loads as null, but it lacks a source either way, so the checks agree.
SELECT layer, table_name, row_count, revenue::BIGINT AS revenue,
       CASE layer WHEN 'audit' THEN (SELECT count(*) FROM dq_suite WHERE status = 'FAIL') END
           AS failed_checks
FROM (
    SELECT 'bronze', 'customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'bronze', 'addresses', count(*), NULL FROM raw_addresses
    UNION ALL SELECT 'bronze', 'memberships', count(*), NULL FROM loaded_cards
    UNION ALL SELECT 'bronze', 'orders', count(*), NULL FROM raw_orders
    UNION ALL SELECT 'bronze', 'payments', count(*), NULL FROM raw_payments
    UNION ALL SELECT 'bronze', 'refunds', count(*), NULL FROM raw_refunds
    UNION ALL SELECT 'silver', 'customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver', 'addresses', count(*), NULL FROM silver_addresses
    UNION ALL SELECT 'silver', 'memberships', count(*), NULL FROM silver_memberships
    UNION ALL SELECT 'silver', 'orders', count(*), sum(price * quantity) FROM silver_orders
    UNION ALL SELECT 'silver', 'payments', count(*), NULL FROM silver_payments
    UNION ALL SELECT 'silver', 'refunds', count(*), NULL FROM silver_refunds
    UNION ALL SELECT 'gold', 'customer_address', count(*), NULL FROM gold_customer_address
    UNION ALL SELECT 'gold', 'order_summary_monthly', count(*), sum(total_amount)
              FROM gold_order_summary_monthly
    UNION ALL SELECT 'audit', 'dq_results', count(*), NULL FROM dq_suite
) AS stored (layer, table_name, row_count, revenue)
