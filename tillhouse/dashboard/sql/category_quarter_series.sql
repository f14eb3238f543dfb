SELECT
    product_category,
    sum(total_amount) FILTER (quarter = 1) AS q1,
    sum(total_amount) FILTER (quarter = 2) AS q2,
    sum(total_amount) FILTER (quarter = 3) AS q3,
    sum(total_amount) FILTER (quarter = 4) AS q4
FROM sales_by_category_quarter
GROUP BY product_category
