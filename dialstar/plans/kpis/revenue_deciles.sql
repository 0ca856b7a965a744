-- uses: revenue_items
WITH customers AS (
    SELECT customer_id, sum(billed + prepaid)::DECIMAL(24, 4) AS amount
    FROM revenue_items GROUP BY ALL
), placed AS (
    SELECT amount,
           1 + 10 * (row_number() OVER (ORDER BY amount DESC, customer_id) - 1)
               // count(*) OVER () AS decile
    FROM customers
)
SELECT decile::INT AS decile, count(*) AS customers, sum(amount)::DECIMAL(24, 4) AS revenue,
       min(amount) AS lowest_revenue, max(amount) AS highest_revenue,
       sum(sum(amount)) OVER (ORDER BY decile)::DOUBLE
           / nullif(sum(sum(amount)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY placed.decile
