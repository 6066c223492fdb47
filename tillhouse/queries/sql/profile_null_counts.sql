SELECT count(*) AS total_rows, count(*) - count(customer_id) AS null_customer_ids,
       count(*) - count(email) AS null_emails, count(*) - count(telephone) AS null_telephones
FROM raw_customers
