WITH RECURSIVE held AS (
    SELECT subscription_id, plan, date_diff('month', day, $as_of::DATE) AS months_ago
    FROM $daily_holdings WHERE day(day) = 1
), moves AS (
    SELECT earlier.plan AS origin, later.plan AS destination, count(*) AS n
    FROM held AS earlier
    LEFT JOIN held AS later
           ON later.subscription_id = earlier.subscription_id
          AND later.months_ago = earlier.months_ago - 1
    WHERE earlier.months_ago BETWEEN 1 AND 12
    GROUP BY ALL
), rates AS (
    SELECT origin, destination, n / sum(n) OVER (PARTITION BY origin) AS rate FROM moves
    UNION ALL
    SELECT name, name, if(name IN (SELECT origin FROM moves), 0, 1) FROM plans
), steps AS (
    SELECT 0 AS months_ahead, name AS plan,
           (SELECT count(*) FROM held WHERE held.plan = name AND months_ago = 0)::DOUBLE AS expected
    FROM plans
    UNION ALL
    SELECT months_ahead + 1, destination, sum(expected * rate)
    FROM steps JOIN rates ON origin = plan
    WHERE months_ahead < 36 AND destination IS NOT NULL
    GROUP BY ALL
)
SELECT months_ahead, plan, expected AS expected_subscriptions,
       expected * price_monthly AS expected_list_mrr
FROM steps JOIN plans ON name = plan
