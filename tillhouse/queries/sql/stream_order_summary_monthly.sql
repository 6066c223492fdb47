-- The stream ends where the batch job does.
SELECT * FROM gold_order_summary_monthly
