-- The chance of outlasting each of 730 days, summed over all days and over the billing days.
WITH lives AS (
    SELECT plan, billing_cycle, coalesce(cancelled_at <= $as_of, false) AS is_over,
           (epoch_us(if(is_over, cancelled_at, $as_of)) - epoch_us(started_at)) / 864e8 AS age,
           if(is_over, ceil(age), floor(age))::BIGINT AS lived
    FROM $subscription_values
    WHERE started_at <= $as_of AND coalesce(cancelled_at >= started_at, true)
), endings AS (
    SELECT plan, billing_cycle, lived AS tenure_days, count(*) AS ended
    FROM lives WHERE is_over GROUP BY ALL
), steps AS (
    SELECT plan, billing_cycle, tenure_days, ended, count(*) AS at_risk
    FROM endings JOIN lives USING (plan, billing_cycle) WHERE lived >= tenure_days GROUP BY ALL
), curve AS (
    SELECT *, product(1 - ended / at_risk)
                  OVER (PARTITION BY plan, billing_cycle ORDER BY tenure_days) AS survival
    FROM steps
), days AS (
    SELECT *, unnest(range(730)) AS day
    FROM (SELECT plan, billing_cycle, least(max(lived), 730) AS observed_days FROM lives GROUP BY ALL)
), chances AS (
    SELECT *, coalesce((
               SELECT min(survival) FROM curve
               WHERE curve.plan = days.plan AND curve.billing_cycle = days.billing_cycle
                 AND tenure_days <= day
           ), 1) AS outlasts
    FROM days
)
SELECT plan, billing_cycle, sum(outlasts) AS expected_days,
       sum(outlasts * if(billing_cycle = 'monthly', price_monthly, price_annual))
           FILTER (day % if(billing_cycle = 'monthly', 30, 365) = 0) AS expected_billings,
       observed_days
FROM chances JOIN plans ON plans.name = plan
GROUP BY ALL
