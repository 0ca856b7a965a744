UNPIVOT (
    SELECT count(*) AS "Total Customers",
           count(*) - count(deactivation_date) AS "Active Customers",
           count(*) FILTER (customer_type = 'Postpaid') AS "Postpaid Customers",
           count(*) FILTER (customer_type = 'Prepaid') AS "Prepaid Customers",
           (SELECT count(DISTINCT billing_id) FROM stg_billing) AS "Billing Records",
           (SELECT count(DISTINCT cdr_id) FROM stg_cdr) AS "CDR Records"
    FROM src_customer
) ON COLUMNS(*) INTO NAME metric VALUE value
