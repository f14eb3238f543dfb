SELECT 'customer_dim' AS table_name, * FROM customer_dim
UNION ALL BY NAME SELECT 'product_dim' AS table_name, * FROM product_dim
UNION ALL BY NAME SELECT 'order_dim' AS table_name, * FROM order_dim
UNION ALL BY NAME SELECT 'date_dim' AS table_name, * FROM date_dim
UNION ALL BY NAME SELECT 'sales_fact' AS table_name, * FROM sales_fact
