WITH cells AS (
    SELECT folder_id, file_name, line_no, unnest(header) AS name, unnest(fields) AS cell
    FROM split_csv_lines
), ill_formed AS (
    SELECT DISTINCT folder_id, file_name, line_no, true AS has_bad_value
    FROM cells
    WHERE cell NOT IN (FROM missing_markers) AND NOT CASE
        WHEN suffix(name, '_id')
            THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN suffix(name, 'quantity')
            THEN regexp_full_match(cell, '-?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL
        WHEN name = 'product_price' THEN regexp_full_match(cell, '-?0*[0-9]{1,15}(\.[0-9]{1,4})?')
        WHEN name = 'order_date' THEN len(cell) = 10 AND try_cast(cell AS DATE)::VARCHAR IS NOT DISTINCT FROM (cell)
        ELSE true
    END
)
SELECT
    folder_id, file_name, line_no,
    CASE
        WHEN header IS NULL OR list_unique(header) < len(header)
            OR NOT list_has_all(known_columns, header) THEN CASE WHEN is_header THEN 'header' END
        WHEN is_header OR line_text = '' THEN NULL
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) > len(header) THEN 'extra_fields'
        WHEN has_bad_value THEN 'bad_value'
    END AS reason,
    line_text
FROM split_csv_lines
JOIN csv_layouts USING (file_name)
LEFT JOIN ill_formed USING (folder_id, file_name, line_no)
WHERE reason IS NOT NULL
