SELECT order_id, name AS item_name, max(price) AS price
FROM basket_items
WHERE name IS NOT NULL AND price > 500
GROUP BY order_id, name
