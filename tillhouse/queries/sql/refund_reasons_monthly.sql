SELECT strftime(refund_date, '%Y-%m') AS refund_month, refund_reason, refund_source,
       count(*) AS refund_count, count(DISTINCT payment_id) AS refunded_payments,
       sum(refund_amount)::DECIMAL(20, 2) AS refunded_amount
FROM silver_refunds
GROUP BY ALL
