-- The Silver order items that count as sales.
SELECT *, strftime(transaction_timestamp, '%Y-%m') AS transaction_month, price * quantity AS amount
FROM silver_orders
WHERE order_status NOT IN ('Cancelled', 'Pending')
