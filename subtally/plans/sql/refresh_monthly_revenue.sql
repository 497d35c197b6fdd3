WITH everything AS (
    SELECT status, processed_at, amount, false AS is_new FROM payments
    UNION ALL
    SELECT status, processed_at, amount, true FROM $stream_ingest_payments
)
SELECT date_trunc('month', processed_at)::DATE AS month,
       count(*) AS total_payments, sum(amount)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (is_new) AS added_payments,
       sum(if(is_new, amount, 0))::DECIMAL(18, 2) AS added_revenue
FROM everything
WHERE status = 'succeeded'
GROUP BY ALL
