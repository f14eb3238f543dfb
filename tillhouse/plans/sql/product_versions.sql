WITH saves AS (
    SELECT * FROM product_updates
    WHERE NOT list_contains((FROM marker_list), COLUMNS(*)::VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT *, [product_name, product_brand, product_category, product_price::VARCHAR] AS tracked
    FROM saves
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY changed_at)
)
SELECT
    product_id, row_number() OVER history AS version,
    product_name, product_brand, product_category, product_price,
    changed_at AS valid_from, lead(changed_at) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY product_id ORDER BY changed_at)
