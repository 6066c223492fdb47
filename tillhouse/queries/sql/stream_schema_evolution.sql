SELECT customer_id, created_timestamp, source_file,
       extras ->> 'store_code' AS store_code, extras ->> 'loyalty_tier' AS loyalty_tier,
       extras ->> 'newsletter' AS newsletter, extras ->> 'referral_count' AS referral_count
FROM (SELECT *, try_cast(extra_fields AS JSON) AS extras FROM raw_customers)
