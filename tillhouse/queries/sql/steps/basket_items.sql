-- One row per element of each basket.
SELECT order_id, item_position::INTEGER AS item_position, item.name AS name, item.price AS price
FROM (
    SELECT order_id, generate_subscripts(items, 1) AS item_position, unnest(items) AS item
    FROM priced_baskets
)
