WITH sold AS (
    SELECT last_day(order_date) AS month_end, count(*) AS lines, sum(quantity * product_price) AS amount
    FROM order_dim
    SEMI JOIN product_dim USING (product_id)
    SEMI JOIN complete_customers USING (customer_id)
    GROUP BY ALL
), fact AS (
    SELECT last_day(date) AS month_end, count(*) AS lines, sum(total_amount) AS amount
    FROM sales_fact GROUP BY ALL
), charted AS (
    SELECT last_day(date) AS month_end, count(*) AS lines, sum(total_amount) AS amount
    FROM sales_star GROUP BY ALL
)
SELECT
    month_end,
    sold.lines AS sold_lines, fact.lines AS fact_lines, charted.lines AS charted_lines,
    sold.amount AS sold_amount, fact.amount AS fact_amount, charted.amount AS charted_amount
FROM sold JOIN fact USING (month_end) JOIN charted USING (month_end)
