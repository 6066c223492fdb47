SELECT order_id,
       CASE WHEN smart IS NOT NULL THEN coalesce(array_to_string(smart, '|'), '') END AS smart_items,
       len(smart)::INTEGER AS smart_count
FROM (
    SELECT order_id, [item.name FOR item IN items IF contains(item.name, 'smart')] AS smart
    FROM priced_baskets
)
