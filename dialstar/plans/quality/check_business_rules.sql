-- uses: cleanse_customer, cleanse_billing, latest_usage
SELECT table_name, rule, rows_checked, violations
FROM (UNPIVOT (
    SELECT 'stg_customer' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (NOT regexp_full_match(msisdn, '[0-9]+')) AS number_not_digits,
           count(*) FILTER (deactivation_date < activation_date) AS left_before_joining
    FROM cleanse_customer
    UNION ALL BY NAME
    SELECT 'stg_billing' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (total_charge <= 0) AS total_not_positive,
           count(*) FILTER (amount_paid > greatest(total_charge, 0)) AS overpaid,
           count(*) FILTER (amount_paid > 0 AND payment_date IS NULL) AS payment_without_date,
           count(payment_date) FILTER (amount_paid <= 0) AS date_without_payment,
           count(*) FILTER (payment_date < invoice_issued_date) AS paid_before_issue,
           count(*) FILTER (invoice_issued_date <> billing_period_end + 1) AS not_issued_on_time
    FROM cleanse_billing
    UNION ALL BY NAME
    SELECT 'stg_cdr' AS table_name, count(*) AS rows_checked,
           count(*) FILTER (usage_end < usage_start) AS ends_before_start,
           count(*) FILTER (usage_end > usage_start + INTERVAL 24 HOUR) AS open_too_long,
           count(*) FILTER (quantity <= 0) AS quantity_not_positive,
           count(*) FILTER (quantity > 1000000) AS quantity_too_large,
           count(*) FILTER (usage_start > load_date) AS starts_after_load,
           count(*) FILTER (usage_start < load_date - INTERVAL 365 DAY) AS starts_long_before_load,
           count(*) FILTER (charge < 0) AS negative_charge
    FROM latest_usage
) ON COLUMNS(* EXCLUDE (table_name, rows_checked)) INTO NAME rule VALUE violations)
