SELECT order_id, upper(name) AS item_name, max(price) AS price
FROM basket_items
WHERE name IS NOT NULL
GROUP BY order_id, item_name
