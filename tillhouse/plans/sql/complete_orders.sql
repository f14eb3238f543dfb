SELECT * FROM shop_orders
WHERE NOT list_contains((FROM marker_list), COLUMNS(*)::VARCHAR)
