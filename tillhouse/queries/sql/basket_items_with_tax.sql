SELECT order_id, item_position, upper(name) AS name, (price * 1.10)::DECIMAL(14, 2) AS price_with_tax
FROM basket_items
