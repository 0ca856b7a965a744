-- uses: revenue_items
WITH customers AS (
    SELECT month, region, customer_id, sum(billed + prepaid)::DECIMAL(24, 4) AS revenue
    FROM revenue_items GROUP BY ALL
)
SELECT month, region,
       row_number() OVER (
           PARTITION BY month, region ORDER BY revenue DESC, customer_id
       )::INT AS position,
       customer_id, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month, region), 0) AS revenue_share
FROM customers
QUALIFY position <= 10
