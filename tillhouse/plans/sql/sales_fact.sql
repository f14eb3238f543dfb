SELECT date, order_id, product_id, customer_id, amount::DECIMAL(19, 4) AS total_amount
FROM sales_lines
