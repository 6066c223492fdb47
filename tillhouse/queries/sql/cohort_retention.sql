SELECT cohort_month, months_since, count(*) AS active_customers,
       coalesce(sum(total_amount), 0)::BIGINT AS total_revenue,
       count(*) / first(count(*)) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention
FROM (
    SELECT total_amount, min(transaction_month) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', (cohort_month || '-01')::DATE, (transaction_month || '-01')::DATE)
               ::INTEGER AS months_since
    FROM gold_order_summary_monthly
    WHERE customer_id IS NOT NULL AND transaction_month IS NOT NULL
)
GROUP BY cohort_month, months_since
