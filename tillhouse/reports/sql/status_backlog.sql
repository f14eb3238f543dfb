WITH changes AS (
    SELECT
        order_id, changed_at::DATE AS day,
        translate(trim(order_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status,
        lead(day) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS next_day
    FROM order_updates
    WHERE order_id IS NOT NULL AND order_status NOT IN (FROM missing_markers)
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM changes
)
SELECT
    date,
    count(*) FILTER (status = 'pending') AS pending_orders,
    count(*) FILTER (status = 'shipped') AS shipped_orders
FROM days JOIN changes ON day <= date AND (next_day IS NULL OR date < next_day)
GROUP BY date
