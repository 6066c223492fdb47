SELECT (row_number() OVER (ORDER BY total_revenue DESC, customer_name NULLS FIRST))::INTEGER
           AS revenue_rank, *
FROM (
    SELECT customer_name, sum(total_amount)::BIGINT AS total_revenue
    FROM dashboard_sales_model
    GROUP BY customer_name
)
QUALIFY revenue_rank <= 10
