-- Empty text loads as null.
SELECT customer_id, nullif(address_type, '') AS address_type,
       nullif(address_line_1, '') AS address_line_1, nullif(city, '') AS city,
       nullif(state, '') AS state, nullif(postcode, '') AS postcode, source_file, landed_on
FROM raw_addresses
