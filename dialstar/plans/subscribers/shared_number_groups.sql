WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, trim(msisdn, ' ') AS number FROM stg_customer WHERE number <> ''
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM stg_customer
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN held a ON a.customer_id = r.other_id
    JOIN held b ON b.number = a.number
)
SELECT r.customer_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
       count(DISTINCT number) AS group_numbers
FROM reachable r LEFT JOIN held h ON h.customer_id = r.other_id
GROUP BY r.customer_id
