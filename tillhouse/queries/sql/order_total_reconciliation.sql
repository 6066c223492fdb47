SELECT order_id, max(total_amount) AS stated_total,
       coalesce(sum(price * quantity), 0)::BIGINT AS items_total,
       count(*) FILTER (price IS NULL OR quantity IS NULL) AS unpriced_items,
       stated_total - items_total AS difference
FROM silver_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING difference IS NULL OR difference <> 0
