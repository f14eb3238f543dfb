WITH orphans AS (
    SELECT 'order_dim' AS table_name, 'date' AS key_name, order_date::VARCHAR AS value
    FROM order_dim ANTI JOIN calendar_days ON order_date = date
    UNION ALL SELECT 'order_dim', 'customer_id', customer_id::VARCHAR
    FROM order_dim ANTI JOIN customer_dim USING (customer_id)
    UNION ALL SELECT 'order_dim', 'product_id', product_id::VARCHAR
    FROM order_dim ANTI JOIN product_dim USING (product_id)
    UNION ALL SELECT 'sales_fact', 'date', date::VARCHAR
    FROM sales_fact ANTI JOIN date_dim USING (date)
    UNION ALL SELECT 'sales_fact', 'customer_id', customer_id::VARCHAR
    FROM sales_fact ANTI JOIN customer_dim USING (customer_id)
    UNION ALL SELECT 'sales_fact', 'product_id', product_id::VARCHAR
    FROM sales_fact ANTI JOIN product_dim USING (product_id)
), checked AS (
    SELECT table_name, unnest(['date', 'customer_id', 'product_id']) AS key_name
    FROM (VALUES ('order_dim'), ('sales_fact')) AS names (table_name)
)
SELECT table_name, key_name, count(value) AS orphan_count, count(DISTINCT value) AS orphan_values
FROM checked LEFT JOIN orphans USING (table_name, key_name)
GROUP BY ALL
