WITH latest AS (
    SELECT order_id, order_status FROM order_updates
    WHERE order_status NOT IN (FROM missing_markers)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT o.* REPLACE (coalesce(latest.order_status, o.order_status) AS order_status)
FROM order_dim o LEFT JOIN latest USING (order_id)
