-- uses: latest_usage
WITH priced AS (
    SELECT cdr_id, charge, quantity::DECIMAL(24, 3) * unit_price AS price
    FROM latest_usage LEFT JOIN stg_service USING (service_id)
)
SELECT cdr_id, charge,
       try_cast(round(price, 4) AS DECIMAL(10, 4)) AS list_charge,
       try_cast(round(price * 0.80, 4) AS DECIMAL(10, 4)) AS low_charge,
       try_cast(round(price * 1.20, 4) AS DECIMAL(10, 4)) AS high_charge,
       CASE WHEN list_charge IS NULL OR low_charge IS NULL OR high_charge IS NULL THEN 'unrated'
            WHEN charge IS NULL THEN 'uncharged'
            WHEN charge < low_charge AND charge < high_charge THEN 'under'
            WHEN charge > low_charge AND charge > high_charge THEN 'over'
            ELSE 'ok' END AS verdict
FROM priced
