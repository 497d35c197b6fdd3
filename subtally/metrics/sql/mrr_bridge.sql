WITH calendar AS (
    SELECT unnest(
               range(date_trunc('month', min(started_at)), date_trunc('month', $as_of), '1 month')
           )::DATE AS month
    FROM subscriptions
), moves AS (
    SELECT *, bool_or(a <> 0) OVER (PARTITION BY customer_id ORDER BY month) AS has_paid
    FROM $customer_months
), yearly AS (
    SELECT month,
           sum(a) AS opening_mrr,
           sum(b) FILTER (a = 0 AND NOT has_paid) AS new_mrr,
           sum(b) FILTER (a = 0 AND has_paid) AS reactivation_mrr,
           sum(b - a) FILTER (a <> 0 AND b <> 0 AND b > a) AS expansion_mrr,
           sum(a - b) FILTER (a <> 0 AND b <> 0 AND b < a) AS contraction_mrr,
           sum(a) FILTER (b = 0) AS churned_mrr,
           sum(b) AS closing_mrr
    FROM calendar LEFT JOIN moves USING (month)
    GROUP BY month
)
SELECT month, (coalesce(COLUMNS('_mrr'), 0) // 12 * 0.001)::DECIMAL(18, 2) FROM yearly
