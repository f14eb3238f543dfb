SELECT date, sum(total_amount) AS total_amount FROM sales_star GROUP BY date
