SELECT date, product_name, product_category, product_brand, full_name, quarter, total_amount
FROM sales_fact
JOIN product_dim USING (product_id)
JOIN customer_dim USING (customer_id)
JOIN date_dim USING (date)
