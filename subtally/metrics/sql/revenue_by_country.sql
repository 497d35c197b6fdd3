WITH markets AS (
    SELECT country, count(*) AS customers, sum(total_payments)::BIGINT AS total_payments,
           sum(lifetime_revenue)::DECIMAL(18, 2) AS total_revenue
    FROM $paying_customers
    GROUP BY country
)
SELECT *,
       ((total_revenue * 1000)::HUGEINT // total_payments * 0.001)::DECIMAL(18, 2) AS avg_payment,
       ((total_revenue * 1000)::HUGEINT // customers * 0.001)::DECIMAL(18, 2)
           AS revenue_per_customer
FROM markets
