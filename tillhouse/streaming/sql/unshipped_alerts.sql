WITH changes AS (
    SELECT order_id, changed_at,
        translate(trim(order_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status
    FROM order_updates WHERE order_id IS NOT NULL
), progress AS (
    SELECT
        order_id,
        min(changed_at) FILTER (status = 'pending') AS pending_at,
        min(changed_at) FILTER (status IN ('shipped', 'delivered', 'completed')) AS moved_at
    FROM changes GROUP BY order_id
)
SELECT * FROM progress
WHERE pending_at + INTERVAL 72 HOURS < (SELECT max(received_at) FROM order_updates)
    AND (moved_at IS NULL OR moved_at > pending_at + INTERVAL 72 HOURS)
