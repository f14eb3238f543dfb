WITH months AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))) AS month_end
    FROM sales_star
)
SELECT month_end, coalesce(sum(total_amount), 0) AS total_amount
FROM months LEFT JOIN sales_star ON last_day(date) = month_end
GROUP BY month_end
