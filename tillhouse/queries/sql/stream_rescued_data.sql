SELECT customer_id, source_file, field_name, field_value FROM extra_members
