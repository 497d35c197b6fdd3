SELECT country,
       row_number() OVER (market ORDER BY lifetime_revenue DESC, id)::INTEGER AS position,
       id, name, lifetime_revenue,
       ((lifetime_revenue * 100)::HUGEINT * 100000
           // nullif(sum(lifetime_revenue * 100) OVER market, 0)::HUGEINT * 0.001)::DECIMAL(18, 2)
           AS share_pct
FROM $paying_customers
WINDOW market AS (PARTITION BY country)
QUALIFY position <= 20
