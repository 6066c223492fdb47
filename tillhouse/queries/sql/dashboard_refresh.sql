WITH in_states AS (
    SELECT * FROM dashboard_sales_model WHERE billing_state IN ('Valdrenn', 'Osmerra', 'Tirhollow')
), visuals AS (
    SELECT CASE grouping(month_date, billing_state, customer_name, email)
               WHEN 15 THEN 'cards' WHEN 7 THEN 'month' WHEN 11 THEN 'state' WHEN 13 THEN 'top'
               ELSE 'detail'
           END AS visual,
           month_date, billing_state, customer_name, email,
           sum(total_amount)::BIGINT AS total_revenue, sum(total_orders)::BIGINT AS total_orders,
           sum(total_items)::BIGINT AS items_sold, count(DISTINCT customer_id) AS active_customers,
           sum(total_amount) / nullif(sum(total_orders), 0) AS avg_order_value,
           sum(total_amount) / nullif(active_customers, 0) AS revenue_per_customer
    FROM in_states
    WHERE transaction_month BETWEEN '2024-10' AND '2025-03'
    GROUP BY GROUPING SETS ((), (month_date), (billing_state), (customer_name), (customer_name, email))
)
SELECT visuals.*,
       CASE visual WHEN 'top' THEN row_number() OVER (
           PARTITION BY visual ORDER BY total_revenue DESC NULLS LAST, customer_name NULLS FIRST
       ) END::INTEGER AS revenue_rank,
       (total_revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS revenue_mom
FROM visuals
LEFT JOIN (SELECT month_date, sum(total_amount) AS revenue FROM in_states GROUP BY ALL) AS earlier
    ON earlier.month_date = visuals.month_date - INTERVAL 1 MONTH
QUALIFY visual != 'top' OR revenue_rank <= 10
