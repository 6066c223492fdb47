SELECT customer_id, customer_name,
       CASE WHEN len(words) > 1
            THEN array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN words], ' ')
       END AS full_name
FROM (SELECT *, string_split(trim(customer_name, ' '), ' ') AS words FROM raw_customers)
