WITH placed AS (
    SELECT *, coalesce(order_status NOT IN ('Cancelled', 'Pending'), false) AS is_sale
    FROM ranked_order_items
    WHERE order_id IS NOT NULL AND (keyless OR precedence = 1)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY landed_on DESC, order_status DESC, payment_method DESC, total_amount DESC,
                 transaction_timestamp DESC, customer_id DESC
    )
), paid AS (
    SELECT payment_id, payments.customer_id, payment_status, order_id
    FROM silver_payments AS payments
    LEFT JOIN placed ON placed.customer_id = payments.customer_id
        AND placed.payment_method = payments.payment_method
        AND epoch_us(payment_date + payment_time::TIME) - epoch_us(transaction_timestamp)
            BETWEEN 0 AND 3600000000
    WHERE payment_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_id ORDER BY transaction_timestamp DESC, order_id DESC
    )
)
SELECT order_id, CASE WHEN order_id IS NULL THEN paid.payment_id END AS payment_id,
       coalesce(placed.customer_id, paid.customer_id) AS customer_id,
       count(paid.payment_id) AS attempts,
       count(*) FILTER (payment_status = 'Success') AS successes,
       CASE WHEN order_id IS NULL THEN 'no_order'
            WHEN successes > 0 AND NOT is_sale THEN 'charged_without_sale'
            WHEN successes > 1 THEN 'paid_twice'
            WHEN successes = 0 AND is_sale THEN 'unpaid'
            ELSE 'ok'
       END AS finding
FROM placed FULL JOIN paid USING (order_id)
GROUP BY 1, 2, 3, is_sale
