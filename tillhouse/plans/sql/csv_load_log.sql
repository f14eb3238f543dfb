WITH files AS (
    SELECT folder_id, file_name, count(*) FILTER (NOT is_header AND line_text <> '') AS records
    FROM split_csv_lines GROUP BY ALL
), refused AS (
    SELECT DISTINCT folder_id, file_name, true AS failed FROM faulty_csv_lines
)
SELECT
    folder_id, table_name,
    CASE WHEN failed THEN 'failed' ELSE 'loaded' END AS status,
    CASE WHEN failed THEN 0 ELSE records END AS row_count
FROM files JOIN csv_layouts USING (file_name) LEFT JOIN refused USING (folder_id, file_name)
