SELECT order_id, order_date, customer_id, product_id, order_status, product_price, quantity
FROM complete_orders JOIN complete_items USING (order_id)
