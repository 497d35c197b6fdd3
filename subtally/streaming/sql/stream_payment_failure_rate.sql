SELECT window_start, payment_method, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failed,
       sum(if(status = 'failed', amount, 0))::DECIMAL(18, 2) AS failed_amount,
       (failed * 100000 // attempts * 0.001)::DECIMAL(18, 2) AS failure_pct
FROM (SELECT *, processed_at::DATE - unnest(range(7))::INTEGER AS window_start FROM payments)
GROUP BY window_start, payment_method
