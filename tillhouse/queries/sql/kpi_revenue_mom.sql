SELECT later.month_date, later.total_revenue, earlier.total_revenue AS previous_revenue,
       (later.total_revenue - previous_revenue) / nullif(previous_revenue, 0) AS revenue_mom
FROM revenue_by_month AS later
LEFT JOIN revenue_by_month AS earlier ON earlier.month_date + INTERVAL 1 MONTH = later.month_date
