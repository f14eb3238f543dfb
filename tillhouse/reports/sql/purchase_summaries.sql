SELECT
    customer_id, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT order_id) AS order_count, sum(amount) AS total_amount
FROM sales_lines
GROUP BY customer_id
