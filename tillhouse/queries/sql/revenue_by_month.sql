SELECT (transaction_month || '-01')::DATE AS month_date, sum(total_amount)::BIGINT AS total_revenue
FROM gold_order_summary_monthly
WHERE transaction_month IS NOT NULL
GROUP BY transaction_month
