SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER ())::INT AS spend_score
FROM purchase_summaries
