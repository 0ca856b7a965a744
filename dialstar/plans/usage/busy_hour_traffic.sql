-- uses: latest_usage, load_dim_customer
WITH hours AS (
    SELECT region, usage_date, hour(usage_start)::INT AS busy_hour, count(*) AS busy_records,
           count(DISTINCT u.customer_id) AS busy_customers
    FROM latest_usage u
    LEFT JOIN load_dim_customer c
           ON c.customer_id = u.customer_id AND usage_date BETWEEN effective_from AND effective_to
    GROUP BY ALL
)
SELECT region, usage_date,
       sum(busy_records) OVER (PARTITION BY region, usage_date)::BIGINT AS day_records,
       busy_hour, busy_records, busy_customers, busy_records / day_records AS busy_share
FROM hours
QUALIFY row_number() OVER (
    PARTITION BY region, usage_date ORDER BY busy_records DESC, busy_hour
) = 1
