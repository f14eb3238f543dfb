-- The records of the sound files, each as a map of its values that are not missing.
SELECT table_name, len(known_columns) AS column_count, map_from_entries(list_filter(
    list_zip(header, fields), lambda cell: NOT list_contains(markers, cell[2])
)) AS record
FROM (SELECT *, (FROM marker_list) AS markers FROM split_csv_lines)
JOIN csv_layouts USING (file_name)
ANTI JOIN faulty_csv_lines USING (folder_id, file_name)
WHERE NOT is_header AND line_text <> ''
