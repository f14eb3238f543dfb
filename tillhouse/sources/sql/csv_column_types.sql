WITH columns AS (
    SELECT folder_id, file_name, generate_subscripts(header, 1)::INT AS column_no,
        unnest(header) AS column_name
    FROM split_csv_lines WHERE is_header
), cells AS (
    SELECT folder_id, file_name, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS cell
    FROM split_csv_lines WHERE NOT is_header AND len(fields) <= len(header)
)
SELECT
    folder_id, file_name, column_no, column_name,
    CASE
        WHEN count(cell) = 0 THEN NULL
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'number'
        ELSE 'text'
    END AS inferred_type,
    count(cell) AS value_count
FROM columns
LEFT JOIN (FROM cells WHERE cell NOT IN (FROM missing_markers)) USING (folder_id, file_name, column_no)
GROUP BY ALL
