SELECT * EXCLUDE (landed_on, precedence),
       CASE WHEN landed_on < DATE '2025-01-01' THEN 'kept'
            WHEN payment_id IS NOT NULL
                AND min(landed_on) OVER (PARTITION BY payment_id) < DATE '2025-01-01' THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM ranked_payments
QUALIFY payment_id IS NULL OR precedence = 1
