-- Each line with its unquoted fields (null if it is badly quoted) and its file's header.
WITH split AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        )
    END AS fields
    FROM csv_lines
)
SELECT
    *,
    row_number() OVER file = 1 AS is_header,
    first_value(CASE WHEN line_text <> '' THEN fields END) OVER file AS header
FROM split
WINDOW file AS (PARTITION BY folder_id, file_name ORDER BY line_no)
