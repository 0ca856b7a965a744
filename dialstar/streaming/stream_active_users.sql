WITH placed AS (
    SELECT service_id, customer_id,
           time_bucket(INTERVAL 15 MINUTE, usage_start) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM stg_cdr
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, service_id,
       count(DISTINCT customer_id) AS active_users
FROM placed
GROUP BY window_start, service_id
