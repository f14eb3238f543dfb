WITH sold AS (
    SELECT product_name, date_trunc('month', date) AS month, sum(total_amount) AS amount
    FROM sales_star GROUP BY ALL
), months AS (
    SELECT product_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM sold GROUP BY product_name
)
SELECT
    product_name, last_day(month) AS month_end, coalesce(amount, 0) AS total_amount,
    sum(amount) OVER (PARTITION BY product_name ORDER BY month) AS running_amount
FROM months LEFT JOIN sold USING (product_name, month)
