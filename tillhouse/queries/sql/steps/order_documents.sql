-- Each order line, with its JSON document where the repaired line is one valid object.
SELECT *, row_number() OVER () AS line_number,
       CASE WHEN json_valid(repaired) AND regexp_matches(repaired, '^\s*\{')
            THEN repaired::JSON END AS document
FROM (
    SELECT *, regexp_replace(value, '("order_date": )(\d{4}-\d{2}-\d{2})', '\1"\2"', 'g') AS repaired
    FROM raw_orders
)
