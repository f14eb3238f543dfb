SELECT order_date, count(DISTINCT date) AS match_count, count(*) AS line_count
FROM order_dim LEFT JOIN calendar_days ON order_date = date
GROUP BY order_date
