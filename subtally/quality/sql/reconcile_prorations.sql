WITH changes AS (
    SELECT customer_events.id AS event_id, customer_id, occurred_at,
           (30 - day(occurred_at) % 30)::INTEGER AS days,
           (((taken.price_monthly - dropped.price_monthly) * 1000)::HUGEINT * days // 30 * 0.001)
               ::DECIMAL(18, 2) AS expected,
           if(json_valid(metadata), metadata, NULL) AS details
    FROM customer_events
    JOIN plans AS dropped ON dropped.id = old_plan_id
    JOIN plans AS taken ON taken.id = new_plan_id
    WHERE event_type IN ('upgrade', 'downgrade')
)
SELECT event_id, customer_id, days, expected,
       if(
           json_type(details, '/proration') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
           TRY_CAST(details ->> '/proration' AS DECIMAL(18, 2)),
           NULL
       ) AS logged,
       (logged = expected) IS TRUE AS logged_ok,
       expected = 0 OR EXISTS (
           FROM invoices
           WHERE invoices.customer_id = changes.customer_id AND status <> 'void'
             AND period_start = occurred_at::DATE AND amount = abs(expected)
       ) AS invoiced
FROM changes
