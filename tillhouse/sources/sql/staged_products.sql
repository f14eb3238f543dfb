SELECT * REPLACE (
    CASE WHEN product_name NOT IN (FROM missing_markers) THEN product_name END AS product_name,
    CASE WHEN product_description NOT IN (FROM missing_markers) THEN product_description END
        AS product_description,
    CASE WHEN product_category NOT IN (FROM missing_markers) THEN product_category END
        AS product_category,
    CASE WHEN product_brand NOT IN (FROM missing_markers) THEN product_brand END AS product_brand
)
FROM shop_products
