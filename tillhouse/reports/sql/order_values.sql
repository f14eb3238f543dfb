SELECT
    last_day(date) AS month_end,
    count(*) AS order_count,
    sum(value)::DOUBLE / count(*) AS mean_value,
    list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
    list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90_value
FROM (SELECT order_id, date, sum(amount) AS value FROM sales_lines GROUP BY ALL)
GROUP BY month_end
