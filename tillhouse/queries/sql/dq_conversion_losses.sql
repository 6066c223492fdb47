SELECT table_name, column_name, count(*) AS sent_values, count(*) FILTER (lost) AS lost_values,
       min(sent) FILTER (lost) AS example
FROM (
    SELECT 'customers', 'date_of_birth', sent.date_of_birth, date_of_birth IS NULL
    FROM customer_versions
    UNION ALL SELECT 'customers', 'member_since', sent.member_since, member_since IS NULL
    FROM customer_versions
    UNION ALL SELECT 'customers', 'created_timestamp', sent.created_timestamp,
        created_timestamp IS NULL
    FROM customer_versions
    UNION ALL SELECT 'payments', 'payment_status', payment_status,
        payment_status NOT IN ('1', '2', '3', '4')
    FROM raw_payments
    UNION ALL SELECT 'orders', 'transaction_timestamp', time_text, transaction_timestamp IS NULL
    FROM order_lines
    UNION ALL SELECT 'orders', field, item ->> field,
        try_cast(regexp_extract(item -> field, '^-?\d+$') AS BIGINT) IS NULL
    FROM (
        SELECT item, unnest(['price', 'quantity']) AS field
        FROM (SELECT unnest(items) AS item FROM order_lines)
    )
) AS cells (table_name, column_name, sent, lost)
WHERE sent IS NOT NULL
GROUP BY table_name, column_name
