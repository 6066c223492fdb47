-- Silver is made anew as of each delivery.
WITH days AS (
    SELECT DISTINCT landed_on AS day FROM raw_orders
), known AS (
    SELECT day, strftime(transaction_timestamp, '%Y-%m') AS month,
           CASE WHEN order_status NOT IN ('Cancelled', 'Pending') THEN price * quantity END AS amount
    FROM days JOIN ranked_order_items ON landed_on <= day
    QUALIFY keyless OR precedence = min(precedence) OVER (PARTITION BY day, order_id, item_id)
), figures AS (
    SELECT day, month, sum(amount)::BIGINT AS revenue
    FROM (FROM known UNION ALL SELECT *, 0 FROM days, (SELECT DISTINCT month FROM known))
    GROUP BY ALL
)
SELECT day AS landed_on, month AS transaction_month,
       lag(revenue, 1, 0) OVER (PARTITION BY month ORDER BY day) AS previous_revenue,
       revenue, revenue - previous_revenue AS revenue_change
FROM figures
QUALIFY revenue_change != 0
