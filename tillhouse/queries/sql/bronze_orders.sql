SELECT value, source_file, landed_on FROM raw_orders
