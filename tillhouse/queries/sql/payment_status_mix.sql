SELECT *, payment_count / sum(payment_count) OVER (PARTITION BY payment_month, payment_method)
           AS outcome_share
FROM (
    SELECT strftime(payment_date, '%Y-%m') AS payment_month, payment_method,
           CASE WHEN payment_status IS NULL THEN 'unknown' WHEN payment_status = 'Success' THEN 'paid'
                WHEN payment_status = 'Pending' THEN 'open' ELSE 'lost' END AS outcome,
           count(*) AS payment_count,
           count(*) FILTER (payment_id IN (SELECT payment_id FROM silver_refunds)) AS refunded_payments
    FROM silver_payments
    GROUP BY 1, 2, 3
)
