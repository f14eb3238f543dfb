SELECT
    product_name, product_category, product_brand, full_name, s.date AS order_date, quarter,
    total_amount, s.date::TIMESTAMP AS date,
    row_number() OVER (
        ORDER BY s.date, product_name, product_category, product_brand, full_name, total_amount
    ) AS position
FROM (SELECT DISTINCT * FROM sales_star) s
