-- The distinct items of each line.
SELECT * EXCLUDE (line_number)
FROM (
    SELECT DISTINCT line_number, order_id, order_status, payment_method, total_amount,
           transaction_timestamp, customer_id,
           try_cast(regexp_extract(item -> 'item_id', '^-?\d+$') AS BIGINT) AS item_id,
           item ->> 'name' AS name,
           try_cast(regexp_extract(item -> 'price', '^-?\d+$') AS BIGINT) AS price,
           try_cast(regexp_extract(item -> 'quantity', '^-?\d+$') AS BIGINT) AS quantity,
           item ->> 'category' AS category,
           item ->> '$.details.brand' AS brand,
           item ->> '$.details.color' AS color,
           source_file, landed_on
    FROM (SELECT * EXCLUDE (items, value), unnest(items) AS item FROM order_lines)
)
