-- uses: load_dim_customer
WITH steps AS (
    SELECT date_trunc('month', b.effective_from)::DATE AS month,
           unnest(['region', 'customer_type']) AS attribute,
           unnest([a.region, a.customer_type]) AS from_value,
           unnest([b.region, b.customer_type]) AS to_value
    FROM load_dim_customer a
    JOIN load_dim_customer b
      ON b.customer_id = a.customer_id AND b.effective_from - 1 = a.effective_to
)
SELECT *, count(*) AS moves FROM steps WHERE from_value IS DISTINCT FROM to_value GROUP BY ALL
