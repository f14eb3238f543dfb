SELECT date, product_category, product_brand, sum(total_amount) AS total_amount, count(*) AS line_count
FROM sales_star
GROUP BY date, product_category, product_brand
