WITH columns AS (
    SELECT 'shop_' || replace(table_name, '-', '_') || 's' AS table_name,
        unnest(known_columns) AS column_name, generate_subscripts(known_columns, 1) AS place
    FROM csv_layouts
), judged AS (
    SELECT table_name, cells, markers,
        len(list_filter(cells, lambda cell: cell IS NULL OR list_contains(markers, cell))) AS gaps
    FROM (SELECT *, (FROM marker_list) AS markers FROM shop_rows)
)
SELECT
    table_name, column_name,
    count(gaps) AS row_count,
    count(gaps) FILTER (cells[place] IS NULL) AS null_count,
    count(gaps) FILTER (list_contains(markers, cells[place])) AS marker_count,
    count(gaps) FILTER (gaps = 1 AND (cells[place] IS NULL OR list_contains(markers, cells[place])))
        AS sole_cause_count
FROM columns LEFT JOIN judged USING (table_name)
GROUP BY ALL
