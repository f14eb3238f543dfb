SELECT * FROM shop_customers
WHERE NOT list_contains((FROM marker_list), COLUMNS(*)::VARCHAR)
