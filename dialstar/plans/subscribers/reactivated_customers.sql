WITH daily AS (
    SELECT customer_id, deactivation_date, load_date::DATE AS returned_on
    FROM stg_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id, returned_on ORDER BY load_date DESC) = 1
)
SELECT b.customer_id, a.deactivation_date AS left_on, b.returned_on,
       (b.returned_on - a.deactivation_date)::INT AS days_away
FROM daily b
ASOF JOIN daily a ON a.customer_id = b.customer_id AND b.returned_on > a.returned_on
WHERE b.deactivation_date IS NULL AND a.deactivation_date < b.returned_on
