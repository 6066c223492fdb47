SELECT order_id, name AS item_name, (max(price) * 1.10)::DECIMAL(14, 2) AS price_with_tax
FROM basket_items
WHERE name IS NOT NULL
GROUP BY order_id, name
