SELECT DISTINCT order_id, product_id FROM sales_lines
