SELECT * EXCLUDE (is_update, raw_name) FROM cleaned_accounts a
WHERE is_update OR NOT EXISTS (FROM customer_updates u WHERE u.customer_id = a.customer_id)
