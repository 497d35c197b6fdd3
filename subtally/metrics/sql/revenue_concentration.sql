WITH payers AS (
    SELECT customer_id, sum(amount)::DECIMAL(18, 2) AS lifetime_revenue
    FROM payments WHERE status = 'succeeded' GROUP BY ALL
)
SELECT customer_id, row_number() OVER ranking AS position, lifetime_revenue,
       (sum(lifetime_revenue) OVER ranking)::DECIMAL(18, 2) AS cumulative_revenue,
       ((cumulative_revenue * 100)::HUGEINT * 1000000000
           // nullif(sum(lifetime_revenue * 100) OVER (), 0)::HUGEINT * 0.0000001)::DECIMAL(18, 6)
           AS cumulative_pct
FROM payers
WINDOW ranking AS (ORDER BY lifetime_revenue DESC, customer_id)
