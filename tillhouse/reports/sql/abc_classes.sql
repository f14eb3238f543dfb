WITH ranked AS (
    SELECT
        product_id, sum(amount) AS total_amount, row_number() OVER best_first AS position,
        sum(sum(amount)) OVER best_first AS running, sum(sum(amount)) OVER () AS whole
    FROM sales_lines
    GROUP BY product_id
    HAVING sum(amount) > 0
    WINDOW best_first AS (ORDER BY sum(amount) DESC, product_id)
)
SELECT
    product_id, total_amount, position, running::DOUBLE / whole::DOUBLE AS running_share,
    CASE
        WHEN running - total_amount < whole * 0.80 THEN 'A'
        WHEN running - total_amount < whole * 0.95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
