SELECT * EXCLUDE (extra_fields) FROM raw_customers
