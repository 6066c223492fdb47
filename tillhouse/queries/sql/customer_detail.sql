SELECT customer_name, email, sum(total_orders)::BIGINT AS total_orders,
       sum(total_amount)::BIGINT AS total_revenue,
       sum(total_amount) / nullif(count(DISTINCT customer_id), 0) AS revenue_per_customer
FROM dashboard_sales_model
GROUP BY customer_name, email
