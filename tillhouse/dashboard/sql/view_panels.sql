-- The five charts of each saved view and, under a null id, of the default filter state.
WITH views AS (
    SELECT * FROM dashboard_filters
    UNION ALL SELECT NULL, 'All', 'All', 'Audio', 'All', DATE '2020-07-15', DATE '2023-06-15'
), seen AS (
    SELECT v.filter_id, s.*
    FROM sales_star s JOIN views v
        ON v.product_name IN ('All', s.product_name) AND v.customer_name IN ('All', s.full_name)
        AND v.category IN ('All', s.product_category) AND v.brand IN ('All', s.product_brand)
        AND s.date BETWEEN coalesce(v.start_date, s.date) AND coalesce(v.end_date, s.date)
), points AS (
    SELECT filter_id, 'monthly' AS panel, last_day(date)::VARCHAR AS label, total_amount AS value FROM seen
    UNION ALL
    SELECT filter_id, 'monthly',
        last_day(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)))::VARCHAR, 0
    FROM seen GROUP BY filter_id
    UNION ALL SELECT filter_id, 'daily', date::VARCHAR, total_amount FROM seen
    UNION ALL
    SELECT filter_id, 'category_quarter', quarter || ':' || product_category, total_amount
    FROM seen WHERE quarter IS NOT NULL
    UNION ALL SELECT filter_id, 'brand', product_brand, 1 FROM seen
    UNION ALL SELECT filter_id, 'category', product_category, 1 FROM seen
)
SELECT filter_id, panel, label, sum(value) AS value FROM points GROUP BY ALL
