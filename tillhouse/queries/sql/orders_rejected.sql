SELECT value, source_file, landed_on,
       CASE WHEN trim(value, ' ') = '' THEN 'blank' WHEN NOT readable THEN 'unreadable'
            ELSE 'no_items' END AS reason
FROM order_lines
WHERE coalesce(len(items), 0) = 0
