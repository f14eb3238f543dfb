SELECT
    date_trunc('hour', changed_at) AS hour_start,
    lower(trim(order_status, ' ')) AS status,
    count(*) AS update_count,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM (SELECT DISTINCT * FROM order_updates)
WHERE order_status NOT IN (FROM missing_markers)
GROUP BY ALL
