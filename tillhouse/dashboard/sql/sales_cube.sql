SELECT
    grouping(period, category, brand)::INT AS level,
    coalesce(period, 'All') AS month,
    coalesce(category, 'All') AS product_category,
    coalesce(brand, 'All') AS product_brand,
    sum(total_amount) AS total_amount,
    count(*) AS line_count,
    count(DISTINCT full_name) AS customer_names
FROM (
    SELECT strftime(date, '%Y-%m') AS period, product_category AS category, product_brand AS brand,
        full_name, total_amount
    FROM sales_star
)
GROUP BY CUBE (period, category, brand)
HAVING count(*) > 0
