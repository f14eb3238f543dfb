WITH days AS (
    SELECT product_category, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM sales_lines GROUP BY product_category
), daily AS (
    SELECT product_category, date, coalesce(sum(amount), 0) AS total_amount
    FROM days LEFT JOIN sales_lines USING (product_category, date) GROUP BY ALL
)
SELECT
    *,
    sum(total_amount) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS amount_7d,
    sum(total_amount) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS amount_28d,
    sum(total_amount) OVER (PARTITION BY product_category, year(date) ORDER BY date) AS amount_ytd
FROM daily
WINDOW series AS (PARTITION BY product_category ORDER BY date)
