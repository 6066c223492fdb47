SELECT refund_id, refunds.payment_id, refund_amount, payments.payment_id IS NOT NULL AS matched,
       customer_id, payment_status, (refund_date - payment_date)::INTEGER AS days_to_refund
FROM silver_refunds AS refunds
LEFT JOIN silver_payments AS payments ON payments.payment_id = refunds.payment_id
WHERE refund_id IS NOT NULL
