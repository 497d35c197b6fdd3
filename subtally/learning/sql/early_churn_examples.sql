SELECT billing_cycle = 'annual' AS annual, trial_ends_at IS NOT NULL AS trial,
       price_monthly / 1000 AS price,
       (
           SELECT first(payments.status ORDER BY processed_at, payments.id) = 'failed'
           FROM payments JOIN invoices ON invoices.id = invoice_id
           WHERE subscription_id = subscriptions.id
       ) IS TRUE AS first_failed,
       1 AS intercept,
       (cancelled_at <= started_at + INTERVAL 180 DAYS) IS TRUE AS label
FROM subscriptions JOIN plans ON plans.id = plan_id
WHERE started_at + INTERVAL 180 DAYS <= $as_of
