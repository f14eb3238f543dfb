SELECT
    date, count(*) AS line_count, sum(total_amount) AS total_amount,
    greatest(date, DATE '2023-12-28') AS run_date
FROM sales_fact
WHERE date <= DATE '2023-12-31'
GROUP BY date
