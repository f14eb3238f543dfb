WITH yearly AS (
    SELECT year(date)::INT AS year, product_category, product_id, sum(amount) AS amount, sum(quantity) AS units
    FROM sales_lines GROUP BY ALL
), paired AS (
    SELECT
        year, product_category,
        coalesce(old.amount, 0) AS amount_before,
        coalesce(new.amount, 0) AS amount_now,
        coalesce(old.units > 0 AND new.units > 0, false) AS continued,
        ((old.amount * 10000)::HUGEINT * (new.units - old.units) // nullif(old.units, 0))::DECIMAL(30, 0)
            * 0.0001 AS volume
    FROM yearly new
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) old
        USING (year, product_category, product_id)
)
SELECT
    year, product_category,
    sum(amount_before) AS previous_amount,
    sum(CASE WHEN continued THEN volume ELSE 0 END) AS volume_effect,
    sum(CASE WHEN continued THEN amount_now - amount_before - volume ELSE 0 END) AS price_effect,
    sum(CASE WHEN continued THEN 0 ELSE amount_now - amount_before END) AS range_effect,
    sum(amount_now) AS total_amount
FROM paired
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
GROUP BY ALL
