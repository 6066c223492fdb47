SELECT total_revenue, total_orders, items_sold, active_customers, avg_order_value,
       revenue_per_customer
FROM kpi_month_state_grid
WHERE grain = 'all'
