SELECT order_id, item_id, customer_id, order_status, price, quantity,
       CASE WHEN landed_on < DATE '2025-01-01' THEN 'kept'
            WHEN NOT keyless
                AND min(landed_on) OVER (PARTITION BY order_id, item_id) < DATE '2025-01-01'
            THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM ranked_order_items
QUALIFY keyless OR precedence = 1
