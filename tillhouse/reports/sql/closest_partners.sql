WITH counts AS (SELECT product_id, count(*) AS baskets FROM basket_members GROUP BY ALL)
SELECT
    t.product_id,
    row_number() OVER (PARTITION BY t.product_id ORDER BY pair_orders DESC, other_product_id)::INT
        AS position,
    other_product_id,
    pair_orders,
    pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.baskets * b.baskets) AS lift
FROM product_ties t
JOIN counts a ON a.product_id = t.product_id
JOIN counts b ON b.product_id = t.other_product_id
WHERE pair_orders >= 2
QUALIFY position <= 5
