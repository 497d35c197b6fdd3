-- The rows of customer_segments without the learned segment.
SELECT customer_id,
       (epoch_us($as_of) - epoch_us(max(processed_at))) // 86400000000 AS recency_days,
       count(*) AS total_payments, sum(amount)::DECIMAL(18, 2) AS lifetime_revenue
FROM payments
WHERE status = 'succeeded' AND processed_at <= $as_of
GROUP BY customer_id
