SELECT sum(total_amount)::BIGINT AS total_revenue, sum(total_orders)::BIGINT AS total_orders,
       sum(total_amount) / nullif(sum(total_orders), 0) AS avg_order_value,
       count(DISTINCT customer_id) AS active_customers
FROM gold_order_summary_monthly
WHERE transaction_month BETWEEN '2024-07' AND '2024-12'
