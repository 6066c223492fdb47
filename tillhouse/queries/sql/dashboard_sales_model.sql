SELECT sales.*, (transaction_month || '-01')::DATE AS month_date, customer_name, email, billing_state
FROM gold_order_summary_monthly AS sales
LEFT JOIN gold_customer_address AS customers ON customers.customer_id = sales.customer_id
