SELECT CASE grouping(transaction_month, billing_state)
           WHEN 0 THEN 'month_state' WHEN 1 THEN 'month' WHEN 2 THEN 'state' ELSE 'all' END AS grain,
       transaction_month, billing_state,
       sum(total_amount)::BIGINT AS total_revenue, sum(total_orders)::BIGINT AS total_orders,
       sum(total_items)::BIGINT AS items_sold, count(DISTINCT customer_id) AS active_customers,
       sum(total_amount) / nullif(sum(total_orders), 0) AS avg_order_value,
       sum(total_amount) / nullif(active_customers, 0) AS revenue_per_customer
FROM dashboard_sales_model
GROUP BY CUBE (transaction_month, billing_state)
