SELECT
    table_name, cells[1]::BIGINT AS id, count(*) AS row_count, count(DISTINCT cells) AS distinct_rows,
    count(*) FILTER (list_count(cells) = len(cells) AND NOT list_has_any(cells, (FROM marker_list)))
        AS complete_rows
FROM shop_rows
WHERE id IS NOT NULL
GROUP BY table_name, id
HAVING count(*) > 1
