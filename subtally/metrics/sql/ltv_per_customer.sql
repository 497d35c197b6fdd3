SELECT customers.id,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS lifetime_revenue,
       count(amount) AS total_payments,
       min(processed_at) AS first_payment_at,
       max(processed_at) AS last_payment_at
FROM customers
LEFT JOIN (FROM payments WHERE status = 'succeeded') ON customer_id = customers.id
GROUP BY ALL
