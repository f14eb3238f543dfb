WITH options AS (
    SELECT 'product_name' AS dimension, product_name AS value FROM sales_star
    UNION SELECT 'full_name', full_name FROM sales_star
    UNION SELECT 'product_category', product_category FROM sales_star
    UNION SELECT 'product_brand', product_brand FROM sales_star
)
SELECT dimension, 1 + row_number() OVER (PARTITION BY dimension ORDER BY value) AS position, value
FROM options
UNION ALL
SELECT unnest(['product_name', 'full_name', 'product_category', 'product_brand']), 1, 'All'
