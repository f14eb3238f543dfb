SELECT
    product_id,
    upper(product_name[1]) || lower(product_name[2:]) AS product_name,
    CASE
        WHEN abs(product_price) % 0.02 = 0.005 THEN trunc(product_price, 2)
        ELSE round(product_price, 2)
    END::DECIMAL(19, 2) AS product_price
FROM shop_products
