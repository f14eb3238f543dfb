SELECT
    quarter, product_category, sum(total_amount) AS total_amount,
    row_number() OVER (ORDER BY quarter, product_category) AS position
FROM sales_star
WHERE quarter IS NOT NULL
GROUP BY quarter, product_category
