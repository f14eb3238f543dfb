WITH expected AS (
    SELECT DISTINCT folder_id, unnest(['product', 'customer', 'order', 'order-item']) AS table_name
    FROM csv_lines
)
SELECT folder_id, table_name, coalesce(status, 'missing') AS status, coalesce(row_count, 0) AS row_count
FROM expected LEFT JOIN csv_load_log USING (folder_id, table_name)
