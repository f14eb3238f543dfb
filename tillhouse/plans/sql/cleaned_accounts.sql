-- The complete accounts of the snapshot, and the complete latest updates, after cleaning.
-- DuckDB maps case one letter at a time, so the few special mappings in use are spelled out.
WITH latest AS (
    SELECT * EXCLUDE (update_id, changed_at) FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), accounts AS (
    SELECT *, false AS is_update FROM complete_customers
    UNION ALL
    SELECT *, true FROM latest WHERE NOT list_contains((FROM marker_list), COLUMNS(*)::VARCHAR)
), stripped AS (
    SELECT *, list_transform([first_name, last_name, email], lambda s: regexp_replace(
        regexp_replace(s, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
        '(\pL)Σ(\PL|$)', '\1ς\2', 'g'
    )) AS parts
    FROM accounts
)
SELECT
    customer_id,
    array_to_string(list_transform(
        regexp_extract_all(parts[1] || ' ' || parts[2], '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(replace(run[2:], 'İ', 'i' || chr(775)))
    ), '') AS full_name,
    phone_number,
    lower(replace(parts[3], 'İ', 'i' || chr(775))) AS email,
    address,
    is_update,
    (first_name, last_name) AS raw_name
FROM stripped
