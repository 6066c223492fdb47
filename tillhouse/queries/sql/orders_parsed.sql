SELECT readable, order_id, customer_id, total_amount, order_date, order_status, payment_method,
       time_text AS transaction_timestamp, len(items)::INTEGER AS item_count,
       items[1] ->> '$.details.brand' AS first_item_brand,
       try_cast(regexp_extract(items[1] -> 'price', '^-?\d+$') AS BIGINT) AS first_item_price
FROM order_lines
