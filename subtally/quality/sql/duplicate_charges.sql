SELECT id, lag(id) OVER charges AS previous_id, invoice_id, customer_id, amount, processed_at,
       (epoch_us(processed_at) - epoch_us(lag(processed_at) OVER charges)) // 1000000 AS gap_seconds
FROM payments
WHERE status = 'succeeded'
WINDOW charges AS (PARTITION BY invoice_id, amount ORDER BY processed_at, id)
QUALIFY processed_at <= lag(processed_at) OVER charges + INTERVAL 600 SECONDS
