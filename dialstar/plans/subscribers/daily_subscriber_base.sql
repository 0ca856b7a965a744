-- uses: cleanse_subscription, latest_products
WITH days AS (
    SELECT product_id,
           unnest(generate_series(DATE '2020-01-01', DATE '2025-09-10', INTERVAL 1 DAY)) AS day
    FROM latest_products
), held AS (
    SELECT product_id, customer_id,
           unnest(generate_series(start_date, least(end_date, DATE '2025-09-10'), INTERVAL 1 DAY))
               AS day
    FROM cleanse_subscription
)
SELECT day::DATE AS cal_date, product_id, count(DISTINCT customer_id) AS subscribers
FROM days LEFT JOIN held USING (product_id, day)
GROUP BY ALL
