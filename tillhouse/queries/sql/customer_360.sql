SELECT c.customer_id, customer_name, billing_state,
       EXISTS (
           SELECT 1 FROM silver_memberships AS m
           WHERE try_cast(m.customer_id AS BIGINT) = c.customer_id
       ) AS has_membership,
       coalesce(orders, 0)::BIGINT AS total_orders, coalesce(revenue, 0)::BIGINT AS total_revenue,
       last_order_month,
       (
           SELECT count(*) FROM silver_payments AS p
           WHERE p.customer_id = c.customer_id AND payment_status = 'Success'
       ) AS successful_payments,
       (
           SELECT coalesce(sum(refund_amount), 0)::DECIMAL(20, 2)
           FROM silver_refunds JOIN silver_payments AS p USING (payment_id)
           WHERE p.customer_id = c.customer_id
       ) AS refunded_amount
FROM silver_customers AS c
LEFT JOIN silver_addresses USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(total_orders) AS orders, sum(total_amount) AS revenue,
           max(transaction_month) AS last_order_month
    FROM gold_order_summary_monthly
    GROUP BY customer_id
) USING (customer_id)
