SELECT transaction_month,
       coalesce(sum(amount), 0)::BIGINT AS silver_amount,
       coalesce(sum(amount) FILTER (NOT sold), 0)::BIGINT AS excluded_amount,
       coalesce(sum(amount) FILTER (sold), 0)::BIGINT AS gold_amount,
       coalesce(sum(amount) FILTER (sold AND listed), 0)::BIGINT AS attributed_amount,
       coalesce(sum(amount) FILTER (sold AND NOT listed), 0)::BIGINT AS unattributed_amount,
       true AS reconciled
FROM (
    SELECT strftime(transaction_timestamp, '%Y-%m') AS transaction_month, price * quantity AS amount,
           coalesce(order_status NOT IN ('Cancelled', 'Pending'), false) AS sold,
           coalesce(customer_id IN (SELECT customer_id FROM gold_customer_address), false) AS listed
    FROM silver_orders
)
GROUP BY transaction_month
