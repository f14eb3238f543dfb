WITH prices AS (
    SELECT product_id, changed_at, arg_max(product_price, update_id) AS list_price
    FROM product_updates WHERE product_price IS NOT NULL GROUP BY ALL
)
SELECT
    last_day(date) AS month_end, product_category,
    count(*) AS line_count,
    count(*) FILTER (list_price IS NULL) AS unpriced_lines,
    count(*) FILTER (product_price < list_price) AS discounted_lines,
    coalesce(sum(amount) FILTER (list_price IS NOT NULL), 0) AS paid_amount,
    coalesce(sum(quantity * list_price), 0) AS list_amount
FROM sales_lines l
ASOF LEFT JOIN prices p ON l.product_id = p.product_id AND l.date::TIMESTAMP >= p.changed_at
GROUP BY ALL
