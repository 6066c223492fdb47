SELECT field_name,
       CASE WHEN bool_and(json_kind LIKE '%BIGINT') THEN 'bigint'
            WHEN bool_and(json_kind LIKE '%BIGINT' OR json_kind = 'DOUBLE') THEN 'double'
            WHEN bool_and(json_kind = 'BOOLEAN') THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) AS filled_rows
FROM (
    SELECT field_name, json_kind FROM extra_members
    UNION ALL
    SELECT column_name, CASE column_name WHEN 'customer_id' THEN 'BIGINT' ELSE 'VARCHAR' END
    FROM customer_cells
    WHERE text IS NOT NULL
)
GROUP BY field_name
