SELECT
    year, product_category,
    row_number() OVER (PARTITION BY year, product_category ORDER BY sum(amount) DESC, product_id)::INT
        AS position,
    product_id, sum(amount) AS total_amount, sum(quantity)::BIGINT AS units
FROM (SELECT *, year(date)::INT AS year FROM sales_lines)
GROUP BY year, product_category, product_id
QUALIFY position <= 10
