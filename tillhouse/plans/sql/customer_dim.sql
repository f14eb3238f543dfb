SELECT * EXCLUDE (is_update, raw_name) FROM cleaned_accounts WHERE NOT is_update
