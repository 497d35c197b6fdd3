WITH holdings AS (
    SELECT customer_id AS id, plan, billing_cycle, status, started_at, cancelled_at,
           count(*) AS copies
    FROM $subscription_values
    GROUP BY ALL
)
SELECT id, name, country, plan, billing_cycle, status,
       started_at::DATE AS start_date,
       cancelled_at::DATE AS end_date,
       (copies * paid.lifetime_revenue)::DECIMAL(18, 2) AS lifetime_revenue,
       copies * paid.total_payments AS total_payments,
       ((epoch_us(coalesce(cancelled_at, $as_of)) - epoch_us(started_at)) // 86400000000
           * 100 // 30 * 0.01)::DECIMAL(18, 1) AS months_as_customer
FROM holdings JOIN customers USING (id) JOIN $ltv_per_customer AS paid USING (id)
