SELECT date_trunc('month', processed_at)::DATE AS month, country,
       count(*) AS total_payments, sum(amount)::DECIMAL(18, 2) AS total_revenue,
       ((sum(amount) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(18, 2) AS avg_payment
FROM payments JOIN customers ON customers.id = customer_id
WHERE status = 'succeeded'
GROUP BY ALL
