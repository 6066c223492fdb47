-- Empty text loads as null.
SELECT refund_id, payment_id, refund_timestamp AT TIME ZONE 'UTC' AS refund_timestamp,
       refund_amount, nullif(refund_reason, '') AS refund_reason
FROM raw_refunds
