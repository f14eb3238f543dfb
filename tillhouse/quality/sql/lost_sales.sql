WITH judged AS (
    SELECT quantity * product_price AS amount, CASE
        WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR amount IS NULL
            OR coalesce(product_name, '') IN (FROM missing_markers) THEN 'incomplete_item'
        WHEN (order_id IN (SELECT order_id FROM shop_orders)) IS NOT TRUE THEN 'unknown_order'
        WHEN order_id NOT IN (SELECT order_id FROM complete_orders) THEN 'incomplete_order'
        WHEN (product_id IN (SELECT product_id FROM shop_products)) IS NOT TRUE THEN 'unknown_product'
        WHEN product_id NOT IN (SELECT product_id FROM complete_products) THEN 'incomplete_product'
        WHEN order_id NOT IN (
            SELECT order_id FROM complete_orders SEMI JOIN shop_customers USING (customer_id)
        ) THEN 'unknown_customer'
        WHEN order_id NOT IN (
            SELECT order_id FROM complete_orders SEMI JOIN complete_customers USING (customer_id)
        ) THEN 'incomplete_customer'
        ELSE 'kept'
    END AS outcome
    FROM shop_order_items
)
SELECT outcome, count(*) AS item_count, coalesce(sum(amount), 0) AS total_amount
FROM judged
GROUP BY outcome
