SELECT * EXCLUDE (landed_on)
FROM (
    SELECT refund_id, payment_id,
           (refund_timestamp AT TIME ZONE 'UTC')::DATE AS refund_date,
           strftime(refund_timestamp AT TIME ZONE 'UTC', '%H:%M:%S') AS refund_time,
           refund_amount,
           string_split(raw.refund_reason, ':')[1] AS refund_reason,
           string_split(raw.refund_reason, ':')[2] AS refund_source,
           landed_on
    FROM raw_refunds AS raw
)
QUALIFY refund_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY refund_id
    ORDER BY landed_on DESC, payment_id DESC, refund_date DESC, refund_time DESC,
             refund_amount DESC, refund_reason DESC, refund_source DESC
)
