SELECT
    year, product_id, count(*) AS estimated_lines,
    (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_lines
FROM (SELECT *, year(date)::INT AS year FROM sales_lines)
GROUP BY year, product_id
QUALIFY estimated_lines * 200 >= year_lines
