-- uses: cleanse_subscription
WITH compared AS (
    SELECT *, max(coalesce(end_date, DATE '9999-12-31')) OVER (
               PARTITION BY customer_id ORDER BY start_date, cust_prod_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS furthest_end
    FROM cleanse_subscription
    WHERE end_date IS NULL OR end_date >= start_date
)
SELECT cust_prod_id, customer_id, 'reversed' AS problem, NULL::INT AS gap_days
FROM cleanse_subscription WHERE end_date < start_date
UNION ALL
SELECT cust_prod_id, customer_id, 'overlap', NULL FROM compared WHERE start_date <= furthest_end
UNION ALL
SELECT cust_prod_id, customer_id, 'gap', (start_date - furthest_end - 1)::INT
FROM compared WHERE start_date - furthest_end > 1
