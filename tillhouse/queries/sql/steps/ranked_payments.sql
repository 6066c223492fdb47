-- Every version of every payment, decoded; among those of an id, the least precedence wins.
SELECT *, row_number() OVER (
           PARTITION BY payment_id
           ORDER BY landed_on DESC, customer_id DESC, payment_date DESC, payment_time DESC,
                    payment_status DESC, payment_method DESC
       ) AS precedence
FROM (
    SELECT payment_id, customer_id,
           (raw.payment_date AT TIME ZONE 'UTC')::DATE AS payment_date,
           strftime(raw.payment_date AT TIME ZONE 'UTC', '%H:%M:%S') AS payment_time,
           CASE payment_status WHEN '1' THEN 'Success' WHEN '2' THEN 'Pending'
                               WHEN '3' THEN 'Cancelled' WHEN '4' THEN 'Failed' END AS payment_status,
           payment_method, landed_on
    FROM raw_payments AS raw
)
