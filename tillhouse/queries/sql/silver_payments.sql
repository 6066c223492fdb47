SELECT * EXCLUDE (landed_on, precedence)
FROM ranked_payments
WHERE payment_id IS NULL OR precedence = 1
