SELECT customer_id, transaction_month, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_items, sum(amount)::BIGINT AS total_amount
FROM sold_items
GROUP BY ALL
