SELECT * FROM shop_order_items
WHERE NOT list_contains((FROM marker_list), COLUMNS(*)::VARCHAR)
