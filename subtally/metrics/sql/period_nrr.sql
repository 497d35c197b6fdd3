SELECT month,
       (sum(a) // 12 * 0.001)::DECIMAL(18, 2) AS opening_mrr,
       (sum(b) // 12 * 0.001)::DECIMAL(18, 2) AS closing_mrr,
       (sum(b) * 10000 // nullif(sum(a), 0) * 0.01)::DECIMAL(18, 1) AS nrr_pct
FROM $customer_months
WHERE was_there
GROUP BY month
