SELECT order_id,
       CASE WHEN items IS NOT NULL
            THEN coalesce(array_to_string([upper(item.name) FOR item IN items], '|'), '')
       END AS upper_names,
       len(items)::INTEGER AS item_count
FROM priced_baskets
