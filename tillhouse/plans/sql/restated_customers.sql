WITH old AS (
    SELECT customer_id, count(*) AS lines, sum(total_amount) AS amount FROM sales_fact GROUP BY ALL
), rebuilt AS (
    SELECT customer_id, count(*) AS lines, sum(quantity * o.product_price) AS amount
    FROM order_dim o JOIN product_dim USING (product_id) JOIN merged_customer_dim USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_id,
    coalesce(old.lines, 0) AS lines_before, coalesce(rebuilt.lines, 0) AS lines_after,
    coalesce(old.amount, 0) AS amount_before, coalesce(rebuilt.amount, 0) AS amount_after
FROM old FULL JOIN rebuilt USING (customer_id)
WHERE lines_before <> lines_after
