SELECT * FROM customers JOIN $ltv_per_customer USING (id) WHERE total_payments > 0
