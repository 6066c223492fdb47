SELECT customer_id,
       max(address_line_1) FILTER (address_type = 'shipping') AS shipping_address_line_1,
       max(city) FILTER (address_type = 'shipping') AS shipping_city,
       max(state) FILTER (address_type = 'shipping') AS shipping_state,
       max(postcode) FILTER (address_type = 'shipping') AS shipping_postcode,
       max(address_line_1) FILTER (address_type = 'billing') AS billing_address_line_1,
       max(city) FILTER (address_type = 'billing') AS billing_city,
       max(state) FILTER (address_type = 'billing') AS billing_state,
       max(postcode) FILTER (address_type = 'billing') AS billing_postcode
FROM raw_addresses
GROUP BY customer_id
