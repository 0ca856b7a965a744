-- The keys are these only if all extracts come in one batch.
-- uses: load_dim_customer
SELECT * FROM load_dim_customer
