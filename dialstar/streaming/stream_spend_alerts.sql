WITH first_seen AS (
    SELECT * FROM stg_cdr QUALIFY row_number() OVER (PARTITION BY cdr_id ORDER BY load_date) = 1
), running AS (
    SELECT customer_id, date_trunc('month', usage_start)::DATE AS month, cdr_id,
           load_date AS alerted_at,
           sum(coalesce(charge, 0)) OVER (
               PARTITION BY customer_id, month ORDER BY load_date, cdr_id
           )::DECIMAL(24, 4) AS spend
    FROM first_seen
)
SELECT * FROM running
WHERE spend >= 50
QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY alerted_at, cdr_id) = 1
