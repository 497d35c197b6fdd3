SELECT customer_id, amount, processed_at::DATE AS day, country, customers.id IS NOT NULL AS is_known
FROM payments LEFT JOIN customers ON customers.id = customer_id
WHERE status = 'succeeded'
