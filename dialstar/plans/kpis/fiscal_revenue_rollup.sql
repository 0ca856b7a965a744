-- uses: revenue_items, load_dim_date
SELECT CASE grouping(fiscal_year, fiscal_quarter, fiscal_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       fiscal_year, fiscal_quarter, fiscal_month,
       sum(billed)::DECIMAL(24, 4) AS billed_revenue,
       sum(prepaid)::DECIMAL(24, 4) AS prepaid_revenue,
       sum(billed + prepaid)::DECIMAL(24, 4) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM revenue_items r JOIN load_dim_date ON cal_date = r.day
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, fiscal_month)
HAVING count(*) > 0
