-- The rows of all four operational tables, each as a list of texts.
SELECT 'shop_customers' AS table_name, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM shop_customers
UNION ALL SELECT 'shop_products', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM shop_products
UNION ALL SELECT 'shop_orders', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM shop_orders
UNION ALL SELECT 'shop_order_items', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM shop_order_items
