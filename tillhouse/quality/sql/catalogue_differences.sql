WITH ids AS (
    SELECT product_id FROM (FROM product_dim EXCEPT ALL FROM latest_product_dim)
    UNION
    SELECT product_id FROM (FROM latest_product_dim EXCEPT ALL FROM product_dim)
), in_both AS (
    SELECT product_id, nullif(concat_ws(
        ', ',
        CASE WHEN bool_or(b.product_name <> s.product_name) THEN 'product_name' END,
        CASE WHEN bool_or(b.product_brand <> s.product_brand) THEN 'product_brand' END,
        CASE WHEN bool_or(b.product_category <> s.product_category) THEN 'product_category' END,
        CASE WHEN bool_or(b.product_price <> s.product_price) THEN 'product_price' END
    ), '') AS differing_columns
    FROM product_dim b JOIN latest_product_dim s USING (product_id) GROUP BY product_id
)
SELECT product_id, CASE
    WHEN differing_columns IS NOT NULL THEN 'differs'
    WHEN product_id IN (SELECT product_id FROM in_both) THEN 'repeated'
    WHEN product_id IN (SELECT product_id FROM product_dim) THEN
        if(product_id IN (SELECT product_id FROM product_updates), 'incomplete_update', 'unlogged')
    ELSE if(product_id IN (SELECT product_id FROM shop_products), 'incomplete_listing', 'delisted')
END AS finding, differing_columns
FROM ids LEFT JOIN in_both USING (product_id)
