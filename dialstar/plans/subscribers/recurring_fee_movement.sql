-- uses: cleanse_subscription, latest_products, report_months
WITH month_ends AS (
    SELECT month, unnest([month - 1, last_day(month)]) AS day FROM report_months
), winners AS (
    SELECT month, day, customer_id, product_id
    FROM month_ends
    JOIN cleanse_subscription ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    QUALIFY row_number() OVER (
        PARTITION BY month, day, customer_id ORDER BY start_date DESC, cust_prod_id DESC
    ) = 1
), fees AS (
    SELECT month,
           coalesce(sum(monthly_fee) FILTER (day < month), 0) AS opening,
           coalesce(sum(monthly_fee) FILTER (day >= month), 0) AS closing,
           CASE WHEN opening = 0 THEN 'gained' WHEN closing = 0 THEN 'lost'
                WHEN closing > opening THEN 'upgraded' ELSE 'downgraded' END AS movement
    FROM winners JOIN latest_products USING (product_id)
    GROUP BY month, customer_id
)
SELECT month,
       coalesce(sum(opening), 0)::DECIMAL(22, 2) AS opening_fees,
       sum(if(movement = 'gained', closing - opening, 0))::DECIMAL(22, 2) AS gained,
       sum(if(movement = 'upgraded', closing - opening, 0))::DECIMAL(22, 2) AS upgraded,
       sum(if(movement = 'downgraded', closing - opening, 0))::DECIMAL(22, 2) AS downgraded,
       sum(if(movement = 'lost', closing - opening, 0))::DECIMAL(22, 2) AS lost,
       coalesce(sum(closing), 0)::DECIMAL(22, 2) AS closing_fees
FROM report_months LEFT JOIN fees USING (month)
GROUP BY month
