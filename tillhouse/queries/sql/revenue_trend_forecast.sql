-- Here every state's series is filled in month by month, and fitted by the built-in regression.
WITH dated AS (
    SELECT billing_state, datediff('month', DATE '2000-01-01', month_date) AS x, total_amount
    FROM dashboard_sales_model
    WHERE month_date IS NOT NULL
), series AS (
    SELECT billing_state, x, coalesce(sum(total_amount), 0) AS y
    FROM (
        SELECT * FROM dated
        UNION ALL
        SELECT billing_state, unnest((SELECT generate_series(min(x), max(x)) FROM dated)), 0
        FROM (SELECT DISTINCT billing_state FROM dated)
    )
    GROUP BY billing_state, x
), lines AS (
    SELECT billing_state, avg(x) AS mean_x, avg(y) AS mean_y,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS monthly_slope,
           max(x) + unnest([1, 2, 3]) AS target
    FROM series
    GROUP BY billing_state
)
SELECT billing_state,
       strftime(DATE '2000-01-01' + to_months(target::INTEGER), '%Y-%m') AS forecast_month,
       monthly_slope, mean_y + monthly_slope * (target - mean_x) AS forecast_revenue
FROM lines
