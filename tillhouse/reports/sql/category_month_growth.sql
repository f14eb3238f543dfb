WITH sold AS (
    SELECT product_category, date_trunc('month', date) AS month, sum(amount) AS amount
    FROM sales_lines GROUP BY ALL
), months AS (
    SELECT product_category, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM sold GROUP BY product_category
)
SELECT
    product_category, last_day(month) AS month_end, coalesce(amount, 0) AS total_amount,
    coalesce(amount, 0)::DOUBLE / (
        SELECT amount::DOUBLE FROM sold s
        WHERE s.product_category = m.product_category AND s.month = m.month - INTERVAL 1 MONTH AND amount > 0
    ) AS month_ratio,
    coalesce(amount, 0)::DOUBLE / (
        SELECT amount::DOUBLE FROM sold s
        WHERE s.product_category = m.product_category AND s.month = m.month - INTERVAL 1 YEAR AND amount > 0
    ) AS year_ratio
FROM months m LEFT JOIN sold USING (product_category, month)
