SELECT month::DATE AS month
FROM generate_series(DATE '2020-01-01', DATE '2025-09-01', INTERVAL 1 MONTH) AS months (month)
