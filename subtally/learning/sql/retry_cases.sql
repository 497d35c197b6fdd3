-- The rows of predict_retry_success without the learned probability.
WITH first_attempts AS (
    FROM payments QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY processed_at, id) = 1
)
SELECT invoice_id, processed_at AS failed_at,
       CASE WHEN processed_at < date_trunc('month', $as_of - INTERVAL 30 DAYS) THEN EXISTS (
           FROM payments AS retry
           WHERE retry.invoice_id = first_attempts.invoice_id AND retry.status = 'succeeded'
             AND retry.processed_at <= first_attempts.processed_at + INTERVAL 30 DAYS
       ) END AS recovered
FROM first_attempts
WHERE status = 'failed' AND processed_at >= date_trunc('month', $as_of) - INTERVAL 6 MONTHS
