SELECT transaction_month, category, brand, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS buyers, sum(quantity)::BIGINT AS total_items,
       sum(amount)::BIGINT AS total_amount
FROM sold_items
GROUP BY transaction_month, category, brand
