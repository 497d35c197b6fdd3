WITH logged AS (
    SELECT DISTINCT customer_id, event_type, old_plan_id, new_plan_id, occurred_at
    FROM customer_events
), matrix AS (
    SELECT dropped.name AS from_plan, taken.name AS to_plan, count(*) AS moves,
           sum(coalesce(taken.price_monthly, 0) - dropped.price_monthly) AS change
    FROM logged
    JOIN plans AS dropped ON dropped.id = old_plan_id
    LEFT JOIN plans AS taken ON taken.id = new_plan_id AND event_type IN ('upgrade', 'downgrade')
    WHERE event_type = 'churn' OR taken.id IS NOT NULL
    GROUP BY ALL
)
SELECT from_plan, to_plan, moves,
       (moves * 100000 // sum(moves) OVER (PARTITION BY from_plan) * 0.001)::DECIMAL(18, 2)
           AS share_pct,
       change::DECIMAL(18, 2) AS list_mrr_change
FROM matrix
