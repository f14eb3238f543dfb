SELECT
    product_category, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, product_category) AS position
FROM sales_star
GROUP BY product_category
