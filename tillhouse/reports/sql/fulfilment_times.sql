WITH changes AS (
    SELECT order_id, changed_at,
        translate(trim(order_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status
    FROM order_updates WHERE order_id IS NOT NULL
), started AS (
    SELECT order_id, min(changed_at) AS pending FROM changes WHERE status = 'pending' GROUP BY ALL
), sent AS (
    SELECT *, (
        SELECT min(changed_at) FROM changes c
        WHERE c.order_id = o.order_id AND status = 'shipped' AND changed_at >= pending
    ) AS shipped
    FROM started o
), arrived AS (
    SELECT *, (
        SELECT min(changed_at) FROM changes c
        WHERE c.order_id = o.order_id AND status = 'delivered' AND changed_at >= shipped
    ) AS delivered
    FROM sent o
)
SELECT
    last_day(pending) AS month_end,
    count(*) AS order_count,
    count(shipped) AS shipped_count,
    count(delivered) AS delivered_count,
    avg(epoch_us(shipped) - epoch_us(pending)) / 3.6e9 AS mean_hours_to_ship,
    avg(epoch_us(delivered) - epoch_us(shipped)) / 3.6e9 AS mean_hours_to_deliver
FROM arrived
GROUP BY month_end
