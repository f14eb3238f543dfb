WITH latest AS (
    SELECT * FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT product_id, product_name, product_brand, product_category, product_price
FROM latest
WHERE NOT list_contains((FROM marker_list), COLUMNS(*)::VARCHAR)
