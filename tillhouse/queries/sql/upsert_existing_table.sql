WITH stored AS (
    SELECT * EXCLUDE (source_file) FROM raw_addresses WHERE landed_on < DATE '2025-01-01'
), batch AS (
    SELECT * EXCLUDE (source_file) FROM raw_addresses WHERE landed_on >= DATE '2025-01-01'
    QUALIFY customer_id IS NULL OR address_type IS NULL OR 1 = row_number() OVER (
        PARTITION BY customer_id, address_type
        ORDER BY landed_on DESC, address_line_1 DESC, city DESC, state DESC, postcode DESC
    )
)
SELECT * FROM stored ANTI JOIN batch USING (customer_id, address_type)
UNION ALL
SELECT batch.* FROM batch LEFT JOIN stored USING (customer_id, address_type)
