WITH chosen AS (
    SELECT subscription_id, request_id, customer_id, direction AS event_type,
           old_plan_id, new_plan_id, changed_at,
           (30 - day(changed_at) % 30)::INTEGER AS days,
           (((taken.price_monthly - held.price_monthly) * 1000)::HUGEINT * days // 30 * 0.001)
               ::DECIMAL(10, 2) AS proration
    FROM $classify_plan_changes
    JOIN subscriptions ON subscriptions.id = subscription_id
    JOIN plans AS held ON held.id = old_plan_id
    JOIN plans AS taken ON taken.id = new_plan_id
    WHERE eligible
    WINDOW latest_first AS (PARTITION BY subscription_id ORDER BY changed_at DESC, request_id DESC)
    QUALIFY row_number() OVER latest_first = 1
)
SELECT *,
       if(proration <> 0, abs(proration), NULL) AS amount,
       if(proration <> 0, changed_at::DATE, NULL) AS period_start,
       period_start + days AS period_end,
       if(proration <> 0, changed_at + INTERVAL 2 DAYS, NULL) AS paid_at
FROM chosen
