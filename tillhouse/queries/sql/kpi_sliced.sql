SELECT sum(total_amount)::BIGINT AS total_revenue, sum(total_orders)::BIGINT AS total_orders,
       sum(total_items)::BIGINT AS items_sold, count(DISTINCT customer_id) AS active_customers,
       sum(total_amount) / nullif(sum(total_orders), 0) AS avg_order_value,
       sum(total_amount) / nullif(active_customers, 0) AS revenue_per_customer
FROM dashboard_sales_model
WHERE transaction_month BETWEEN '2024-10' AND '2025-03'
    AND billing_state IN ('Valdrenn', 'Osmerra', 'Tirhollow')
