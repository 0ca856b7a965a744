SELECT strftime(d, '%Y%m%d')::INT AS date_sk,
       d AS cal_date,
       day(d)::INT AS day,
       dayname(d) AS day_name,
       upper(strftime(d, '%a')) AS day_short_name,
       dayofweek(d)::INT + 1 AS day_of_week,
       dayofyear(d)::INT AS day_of_year,
       isodow(d) > 5 AS is_weekend,
       week(d)::INT AS week_of_year,
       month(d)::INT AS month,
       monthname(d) AS month_name,
       upper(strftime(d, '%b')) AS month_short_name,
       quarter(d)::INT AS quarter,
       'Q' || quarter(d) AS quarter_name,
       year(d)::INT AS year,
       date_trunc('month', d)::DATE AS first_day_of_month,
       last_day(d) AS last_day_of_month,
       month(d - INTERVAL 3 MONTH)::INT AS fiscal_month,
       quarter(d - INTERVAL 3 MONTH)::INT AS fiscal_quarter,
       year(d - INTERVAL 3 MONTH)::INT + 1 AS fiscal_year
FROM (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d
)
