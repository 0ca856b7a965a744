-- uses: billing_periods, latest_products
SELECT b.*, monthly_fee
FROM billing_periods b JOIN latest_products USING (product_id)
WHERE product_type = 'Postpaid'
