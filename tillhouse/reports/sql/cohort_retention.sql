WITH members AS (
    SELECT customer_id, last_day(min(date)) AS cohort_month_end,
        count(*) OVER (PARTITION BY last_day(min(date))) AS cohort_size
    FROM sales_lines GROUP BY customer_id
)
SELECT
    cohort_month_end, date_diff('month', cohort_month_end, date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, sum(amount) AS total_amount
FROM sales_lines JOIN members USING (customer_id)
GROUP BY ALL
