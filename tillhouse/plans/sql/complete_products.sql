SELECT * FROM shop_products
WHERE NOT list_contains((FROM marker_list), COLUMNS(*)::VARCHAR)
