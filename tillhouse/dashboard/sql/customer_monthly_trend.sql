WITH own AS (
    SELECT * FROM sales_star WHERE full_name = 'Ysmeril-Tavo O''Kelvran'
), months AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))) AS month_end
    FROM own
)
SELECT month_end, coalesce(sum(total_amount), 0) AS total_amount
FROM months LEFT JOIN own ON last_day(date) = month_end
GROUP BY month_end
