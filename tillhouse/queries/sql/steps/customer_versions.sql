-- Every version of every customer that has an id, with its dates and time converted.
SELECT customer_id, customer_name,
       try_cast(regexp_extract(date_of_birth, '^\s*\d{4}-\d\d-\d\d.*') AS DATE) AS date_of_birth,
       email,
       try_cast(regexp_extract(member_since, '^\s*\d{4}-\d\d-\d\d.*') AS DATE) AS member_since,
       telephone,
       CASE WHEN NOT regexp_matches(created_timestamp, '^\s*\d{4}-\d\d-\d\d') THEN NULL
            WHEN regexp_matches(created_timestamp, ':.*[Z+-]')
            THEN try_cast(created_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE try_cast(created_timestamp AS TIMESTAMP) END AS created_timestamp,
       sent
FROM raw_customers AS sent
WHERE customer_id IS NOT NULL
