-- The mart of all lines against a mart built from the earlier lines alone.
WITH earlier_items AS (
    SELECT *
    FROM ranked_order_items
    WHERE landed_on < DATE '2025-01-01'
    QUALIFY keyless OR precedence = min(precedence) OVER (PARTITION BY order_id, item_id)
), earlier_mart AS (
    SELECT customer_id, strftime(transaction_timestamp, '%Y-%m') AS transaction_month,
           count(DISTINCT order_id) AS old_orders, sum(quantity)::BIGINT AS old_items,
           sum(price * quantity)::BIGINT AS old_amount
    FROM earlier_items
    WHERE order_status NOT IN ('Cancelled', 'Pending')
    GROUP BY ALL
)
SELECT coalesce(o.customer_id, n.customer_id) AS customer_id,
       coalesce(o.transaction_month, n.transaction_month) AS transaction_month,
       CASE WHEN old_orders IS NULL THEN 'added' WHEN total_orders IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_orders, old_items, old_amount,
       total_orders AS new_orders, total_items AS new_items, total_amount AS new_amount
FROM earlier_mart AS o
FULL JOIN gold_order_summary_monthly AS n
    ON o.customer_id IS NOT DISTINCT FROM n.customer_id
    AND o.transaction_month IS NOT DISTINCT FROM n.transaction_month
WHERE old_orders IS DISTINCT FROM total_orders OR old_items IS DISTINCT FROM total_items
    OR old_amount IS DISTINCT FROM total_amount
