SELECT order_id,
       CASE WHEN list_bool_or(found) THEN true
            WHEN list_count(found) = len(found) THEN false END AS has_monitor
FROM (SELECT order_id, [contains(item.name, 'monitor') FOR item IN items] AS found FROM priced_baskets)
