WITH cells AS (
    SELECT 'raw_customers' AS table_name, column_name, text FROM customer_cells
    UNION ALL
    SELECT 'raw_addresses', column_name, text
    FROM (
        SELECT customer_id::VARCHAR AS customer_id, address_type, address_line_1, city, state, postcode
        FROM raw_addresses
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT *, CASE column_name WHEN 'customer_id' THEN text::BIGINT END AS number, count(*) AS copies
    FROM cells
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, NULL, NULL, 0
    FROM information_schema.columns
    WHERE table_name IN ('raw_customers', 'raw_addresses')
      AND column_name NOT IN ('extra_fields', 'source_file', 'landed_on')
)
SELECT table_name, column_name,
       CASE column_name WHEN 'customer_id' THEN 'bigint' ELSE 'string' END AS data_type,
       sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       count(text) AS distinct_count,
       coalesce(min(number)::VARCHAR, min(text)) AS min_value,
       coalesce(max(number)::VARCHAR, max(text)) AS max_value,
       first(text ORDER BY copies DESC, number, text) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(copies) FILTER (text IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY table_name, column_name
