SELECT billing_state, sum(total_amount)::BIGINT AS total_revenue
FROM dashboard_sales_model
GROUP BY billing_state
