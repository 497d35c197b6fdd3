WITH RECURSIVE tiers AS ($plan_tiers), backlog AS (
    SELECT request_id, subscription_id, new_plan_id, changed_at,
           cancelled_at IS NULL
               AND changed_at BETWEEN started_at + INTERVAL 30 DAYS AND $as_of - INTERVAL 30 DAYS
               AS is_timely,
           row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM plan_change_requests) JOIN subscriptions ON id = subscription_id
    WHERE changed_at IS NOT NULL
), replay AS (
    SELECT id AS subscription_id, 0::BIGINT AS turn, NULL::VARCHAR AS plan_before,
           false AS accepted, plan_id AS plan_after, NULL::DECIMAL(18, 2) AS rise
    FROM subscriptions
    UNION ALL
    SELECT backlog.subscription_id, backlog.turn, replay.plan_after,
           (is_timely AND abs(taken.tier - held.tier) = 1) IS TRUE AS goes_through,
           if(goes_through, new_plan_id, replay.plan_after),
           taken.price_monthly - held.price_monthly
    FROM replay
    JOIN backlog
      ON backlog.subscription_id = replay.subscription_id AND backlog.turn = replay.turn + 1
    LEFT JOIN tiers AS held ON held.id = replay.plan_after
    LEFT JOIN tiers AS taken ON taken.id = new_plan_id
)
SELECT request_id, subscription_id, changed_at, plan_before, plan_after, accepted,
       if(accepted, (rise * 1000)::HUGEINT * (30 - day(changed_at) % 30) // 30 * 0.001, NULL)
           ::DECIMAL(10, 2) AS proration
FROM backlog JOIN replay USING (subscription_id, turn)
