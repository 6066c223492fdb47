SELECT * EXCLUDE (source_file, landed_on, keyless, precedence)
FROM ranked_order_items
WHERE keyless OR precedence = 1
