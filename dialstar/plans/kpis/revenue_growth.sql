-- uses: revenue_items
WITH monthly AS (
    SELECT region, month, sum(billed + prepaid)::DECIMAL(24, 4) AS revenue
    FROM revenue_items GROUP BY ALL
)
SELECT this.*,
       (this.revenue - m.revenue)::DOUBLE / nullif(m.revenue, 0) AS month_growth,
       (this.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0) AS year_growth,
       sum(this.revenue) OVER (
           PARTITION BY this.region, year(this.month - INTERVAL 3 MONTH) ORDER BY this.month
       )::DECIMAL(24, 4) AS fiscal_ytd_revenue
FROM monthly this
LEFT JOIN monthly m
       ON m.region IS NOT DISTINCT FROM this.region AND m.month = this.month - INTERVAL 1 MONTH
LEFT JOIN monthly y
       ON y.region IS NOT DISTINCT FROM this.region AND y.month = this.month - INTERVAL 1 YEAR
