SELECT 'sales_fact' AS table_name, count(*) AS row_count, coalesce(sum(total_amount), 0) AS total_amount
FROM sales_fact
UNION ALL SELECT 'order_dim', count(*), coalesce(sum(quantity * product_price), 0) FROM order_dim
UNION ALL SELECT 'customer_dim', count(*), NULL FROM customer_dim
UNION ALL SELECT 'product_dim', count(*), NULL FROM product_dim
UNION ALL SELECT 'date_dim', count(*), NULL FROM date_dim
