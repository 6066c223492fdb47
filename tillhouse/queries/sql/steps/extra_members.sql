-- One row per member of a customer record's extra fields that is not JSON null.
SELECT customer_id, source_file, member.key AS field_name, member.value ->> '$' AS field_value,
       json_type(member.value) AS json_kind
FROM (
    SELECT *, unnest(map_entries(try_cast(try_cast(extra_fields AS JSON) AS MAP(VARCHAR, JSON))))
               AS member
    FROM raw_customers
)
WHERE field_value IS NOT NULL
