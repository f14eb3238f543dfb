WITH products AS (
    SELECT unnest(min(p)) FROM complete_products p GROUP BY p.product_id
), orders AS (
    SELECT unnest(min(o)) FROM complete_orders o GROUP BY o.order_id
), items AS (
    SELECT unnest(min(i)) FROM complete_items i GROUP BY i.order_item_id
), customers AS (
    SELECT customer_id, arg_min(full_name, raw_name) AS full_name
    FROM cleaned_accounts WHERE NOT is_update GROUP BY customer_id
)
SELECT
    order_date AS date, order_id, product_id, customer_id,
    (quantity * items.product_price)::DECIMAL(19, 4) AS total_amount,
    products.product_name, product_category, product_brand, full_name
FROM items
JOIN orders USING (order_id)
JOIN products USING (product_id)
JOIN customers USING (customer_id)
