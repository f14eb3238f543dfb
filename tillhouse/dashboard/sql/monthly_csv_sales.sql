WITH complete AS (
    SELECT table_name, record, record['order_id']::BIGINT AS order_id,
        record['product_id']::BIGINT AS product_id, record['customer_id']::BIGINT AS customer_id
    FROM loaded_csv_records WHERE cardinality(record) = column_count
), products AS (
    SELECT product_id FROM complete WHERE table_name = 'product'
), customers AS (
    SELECT customer_id FROM complete WHERE table_name = 'customer'
), fact AS (
    SELECT o.record['order_date']::DATE AS date, i.product_id, o.customer_id,
        i.record['quantity']::INT * i.record['product_price']::DECIMAL(19, 4) AS amount
    FROM complete o
    JOIN complete i USING (order_id)
    JOIN products p ON p.product_id = i.product_id
    JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.table_name = 'order' AND i.table_name = 'order-item'
), star AS (
    SELECT date, amount FROM fact JOIN products USING (product_id) JOIN customers USING (customer_id)
), months AS (
    SELECT DISTINCT last_day(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))) AS month_end
    FROM star
)
SELECT month_end, coalesce(sum(amount), 0) AS total_amount, count(amount) AS line_count
FROM months LEFT JOIN star ON last_day(date) = month_end
GROUP BY month_end
