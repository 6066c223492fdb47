SELECT view_scope, source_file, count(*) AS row_count,
       count(DISTINCT customer_id) AS distinct_customers,
       view_scope = 'global' AS seen_by_other_session
FROM (SELECT *, unnest(['session', 'global']) AS view_scope FROM raw_customers)
GROUP BY view_scope, source_file
