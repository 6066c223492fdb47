WITH sent AS (
    SELECT DISTINCT customer_id, address_type, address_line_1, city, state, postcode
    FROM raw_addresses
    WHERE customer_id IS NOT NULL AND address_type IN ('shipping', 'billing')
), blends AS (
    SELECT customer_id, address_type, max(address_line_1) AS address_line_1, max(city) AS city,
           max(state) AS state, max(postcode) AS postcode
    FROM sent
    GROUP BY customer_id, address_type
    EXCEPT SELECT * FROM sent
)
SELECT *
FROM blends
JOIN (SELECT customer_id, address_type, count(*) AS source_addresses FROM sent GROUP BY ALL)
    USING (customer_id, address_type)
