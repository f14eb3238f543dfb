SELECT product_id, product_name, product_brand, product_category, product_price
FROM complete_products
