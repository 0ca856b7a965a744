SELECT row_number() OVER (ORDER BY service_id) AS service_sk,
       service_id, service_name, unit_of_measure, unit_price
FROM stg_service
