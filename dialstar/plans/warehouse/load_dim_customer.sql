WITH daily AS (
    SELECT customer_id, trim(msisdn, ' ') AS msisdn, trim(region, ' ') AS region,
           trim(customer_type, ' ') AS customer_type, activation_date, load_date::DATE AS load_day
    FROM stg_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_day ORDER BY load_date DESC) = 1
), changes AS (
    SELECT *, if(row_number() OVER w = 1, least(activation_date, load_day), load_day) AS first_day
    FROM daily
    WINDOW w AS (PARTITION BY customer_id ORDER BY load_day)
    QUALIFY row_number() OVER w = 1
         OR msisdn IS DISTINCT FROM lag(msisdn) OVER w
         OR region IS DISTINCT FROM lag(region) OVER w
         OR customer_type IS DISTINCT FROM lag(customer_type) OVER w
)
SELECT row_number() OVER (ORDER BY customer_id, first_day) AS cust_sk,
       customer_id, msisdn, region, customer_type,
       first_day AS effective_from,
       coalesce(lead(first_day) OVER v - 1, DATE '9999-12-31') AS effective_to,
       lead(first_day) OVER v IS NULL AS is_current
FROM changes
WINDOW v AS (PARTITION BY customer_id ORDER BY first_day)
