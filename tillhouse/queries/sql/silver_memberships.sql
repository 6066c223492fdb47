SELECT regexp_extract(path, '/([0-9]+)\.png$', 1) AS customer_id,
       octet_length(content) AS byte_count, sha256(content) AS card_sha256
FROM loaded_cards
QUALIFY 1 = row_number() OVER (PARTITION BY customer_id ORDER BY landed_on DESC, path DESC)
