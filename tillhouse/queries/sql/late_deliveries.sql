SELECT feed, landed_on, count(*) AS row_count, count(*) - count(event_day) AS undated_rows,
       count(*) FILTER (landed_on - event_day > 7) AS late_rows,
       max(landed_on - event_day)::INTEGER AS max_delay_days,
       count(DISTINCT strftime(event_day, '%Y-%m')) AS months_touched
FROM (
    SELECT 'orders', landed_on, transaction_timestamp::DATE FROM order_lines
    UNION ALL SELECT 'payments', landed_on, (payment_date AT TIME ZONE 'UTC')::DATE FROM raw_payments
    UNION ALL SELECT 'refunds', landed_on, (refund_timestamp AT TIME ZONE 'UTC')::DATE FROM raw_refunds
) AS events (feed, landed_on, event_day)
GROUP BY feed, landed_on
