SELECT
    order_date AS date, order_id, product_id, customer_id, product_category, quantity,
    o.product_price, quantity * o.product_price AS amount
FROM order_dim o
JOIN product_dim USING (product_id)
JOIN complete_customers USING (customer_id)
