WITH histories AS (
    SELECT list(payments ORDER BY processed_at, id) AS attempts,
           list_position(list(status ORDER BY processed_at, id), 'succeeded') AS success
    FROM payments
    GROUP BY invoice_id
), outcomes AS (
    SELECT date_trunc('month', attempts[1].processed_at)::DATE AS month,
           attempts[1].payment_method AS payment_method,
           attempts[1].status = 'failed' AS has_failed,
           if(has_failed, success - 1, NULL) AS retries,
           if(has_failed, attempts[success].amount, NULL) AS won_back
    FROM histories
)
SELECT month, payment_method, count(*) AS invoices,
       count(*) FILTER (has_failed) AS first_failed,
       count(retries) AS recovered,
       coalesce(sum(won_back), 0)::DECIMAL(18, 2) AS recovered_amount,
       (recovered * 10000 // nullif(first_failed, 0) * 0.01)::DECIMAL(18, 1) AS recovery_pct,
       (sum(retries) * 1000 // nullif(recovered, 0) * 0.001)::DECIMAL(18, 2) AS avg_retries
FROM outcomes
GROUP BY month, payment_method
