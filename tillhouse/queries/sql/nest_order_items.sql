SELECT order_id, count(*)::INTEGER AS item_count,
       coalesce(string_agg(name, '|' ORDER BY item_id), '') AS item_names,
       coalesce(string_agg(item_id || '=' || price, '|' ORDER BY item_id), '') AS item_prices
FROM silver_orders
WHERE order_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY order_id
