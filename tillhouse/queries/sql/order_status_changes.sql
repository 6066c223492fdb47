SELECT from_status, to_status, count(*) AS change_count, avg(days) AS mean_days,
       max(days)::INTEGER AS max_days
FROM (
    SELECT max(order_status) AS to_status, lag(to_status) OVER deliveries AS from_status,
           landed_on - lag(landed_on) OVER deliveries AS days
    FROM order_lines
    WHERE order_id IS NOT NULL
    GROUP BY order_id, landed_on
    WINDOW deliveries AS (PARTITION BY order_id ORDER BY landed_on)
)
WHERE days IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
