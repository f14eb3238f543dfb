WITH days AS (
    SELECT unnest(generate_series(min(date), DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM sales_lines
), lines AS (
    SELECT order_date AS date, (order_id, order_item_id) AS item
    FROM complete_orders
    JOIN complete_items USING (order_id)
    JOIN product_dim USING (product_id)
    JOIN complete_customers USING (customer_id)
), daily AS (
    SELECT date, count(item) AS line_count, count(DISTINCT item) AS distinct_items
    FROM days LEFT JOIN lines USING (date) GROUP BY date
), usual AS (
    SELECT today.date, median(earlier.line_count)::DOUBLE AS usual_lines
    FROM daily today
    JOIN daily earlier ON today.date - earlier.date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL HAVING count(*) = 8
)
SELECT *, CASE
    WHEN line_count > 0 AND line_count >= 1.75 * distinct_items THEN 'doubled'
    WHEN line_count > 2 * usual_lines THEN 'high'
    WHEN 2 * line_count < usual_lines THEN 'low'
END AS verdict
FROM daily LEFT JOIN usual USING (date)
WHERE verdict IS NOT NULL
