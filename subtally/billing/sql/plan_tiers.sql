SELECT *, (
           SELECT count(DISTINCT other.price_monthly) FROM plans AS other
           WHERE other.price_monthly <= plans.price_monthly
       )::INTEGER AS tier
FROM plans
