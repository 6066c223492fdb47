WITH refunded AS (
    SELECT customer_id, strftime(refund_date, '%Y-%m') AS refund_month, count(*) AS refunds,
           sum(refund_amount) AS amount
    FROM silver_refunds
    LEFT JOIN silver_payments USING (payment_id)
    GROUP BY ALL
)
SELECT coalesce(s.customer_id, r.customer_id) AS customer_id,
       coalesce(transaction_month, refund_month) AS activity_month,
       coalesce(total_amount, 0) AS gross_revenue, coalesce(refunds, 0) AS refund_count,
       coalesce(amount, 0)::DECIMAL(20, 2) AS refunded_amount,
       (gross_revenue - refunded_amount)::DECIMAL(24, 2) AS net_revenue
FROM gold_order_summary_monthly AS s
FULL JOIN refunded AS r
    ON s.customer_id IS NOT DISTINCT FROM r.customer_id
    AND transaction_month IS NOT DISTINCT FROM refund_month
