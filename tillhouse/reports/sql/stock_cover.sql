WITH stocked AS (
    SELECT product_id, min(product_quantity) AS stock FROM complete_products GROUP BY ALL
), sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM order_dim
    WHERE order_date BETWEEN DATE '2023-10-03' AND DATE '2023-12-31' GROUP BY ALL
)
SELECT
    product_id, stock, coalesce(units, 0) AS units_sold,
    CASE WHEN units > 0 THEN 90 * greatest(stock, 0)::DOUBLE / units END AS days_of_cover
FROM stocked LEFT JOIN sold USING (product_id)
