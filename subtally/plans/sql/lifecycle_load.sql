-- Each stage is another definition, read with the table names bound to the earlier stages' results.
WITH cancelled AS (
    SELECT * EXCLUDE (changed) FROM $apply_cancellations
), collected AS (
    SELECT subscription_id, period_start, min(processed_at) AS paid_at
    FROM invoices JOIN payments ON invoice_id = invoices.id
    WHERE payments.status = 'succeeded'
    GROUP BY ALL
), billed AS (
    WITH subscriptions AS (FROM cancelled)
    SELECT *, if(paid_at IS NULL, 'unpaid', 'paid') AS status
    FROM $billing_schedule LEFT JOIN collected USING (subscription_id, period_start)
), logged AS (
    WITH subscriptions AS (FROM cancelled), invoices AS (FROM billed) FROM $lifecycle_events
), returned AS (
    WITH subscriptions AS (FROM cancelled) FROM $apply_reactivations
), book AS (
    FROM cancelled
    UNION ALL BY NAME
    SELECT * EXCLUDE (subscription_id, request_id), subscription_id AS id FROM returned
), moved AS (
    WITH subscriptions AS (FROM book) FROM $plan_change_run
), written AS (
    SELECT 'subscriptions' AS table_name, status AS kind, started_at::DATE AS day, NULL AS money
    FROM book
    UNION ALL SELECT 'invoices', status, period_start, amount FROM billed
    UNION ALL SELECT 'invoices', 'paid', period_start, amount FROM moved WHERE proration <> 0
    UNION ALL SELECT 'payments', 'succeeded', paid_at::DATE, amount
              FROM billed WHERE paid_at IS NOT NULL
    UNION ALL SELECT 'customer_events', event_type, occurred_at::DATE, NULL FROM logged
    UNION ALL SELECT 'customer_events', 'reactivate', started_at::DATE, NULL FROM returned
    UNION ALL SELECT 'customer_events', event_type, changed_at::DATE, NULL FROM moved
)
SELECT table_name, kind, date_trunc('month', day)::DATE AS month,
       count(*) AS row_count, sum(money)::DECIMAL(18, 2) AS amount
FROM written
GROUP BY ALL
