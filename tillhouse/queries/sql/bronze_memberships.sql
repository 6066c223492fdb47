SELECT path, landed_on, octet_length(content) AS byte_count, sha256(content) AS content_sha256
FROM loaded_cards
