SELECT source_file, landed_on, count(*) AS line_count, count(DISTINCT value) AS distinct_lines,
       sum(strlen(value))::BIGINT AS byte_count
FROM raw_orders
GROUP BY source_file, landed_on
