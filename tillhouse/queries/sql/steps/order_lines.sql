-- The typed top-level fields of each order line. Only an unquoted run of digits is an integer.
SELECT *,
       CASE WHEN NOT regexp_matches(time_text, '^\s*\d{4}-\d\d-\d\d') THEN NULL
            WHEN regexp_matches(time_text, ':.*[Z+-]')
            THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE try_cast(time_text AS TIMESTAMP) END AS transaction_timestamp
FROM (
    SELECT line_number, value, source_file, landed_on, document IS NOT NULL AS readable,
           try_cast(regexp_extract(document -> 'order_id', '^-?\d+$') AS BIGINT) AS order_id,
           try_cast(regexp_extract(document -> 'customer_id', '^-?\d+$') AS BIGINT) AS customer_id,
           try_cast(regexp_extract(document -> 'total_amount', '^-?\d+$') AS BIGINT) AS total_amount,
           document ->> 'order_date' AS order_date,
           document ->> 'order_status' AS order_status,
           document ->> 'payment_method' AS payment_method,
           document ->> 'transaction_timestamp' AS time_text,
           CASE WHEN json_type(document, '$.items') = 'ARRAY'
                THEN json_extract(document, '$.items[*]') END AS items
    FROM order_documents
)
