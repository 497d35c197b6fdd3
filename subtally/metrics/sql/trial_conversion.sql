WITH finished AS (
    SELECT date_trunc('month', trial_ends_at)::DATE AS month, plan,
           status <> 'trialing' AND coalesce(cancelled_at > trial_ends_at, true) AS stayed,
           id IN (
               SELECT subscription_id FROM invoices JOIN payments ON invoice_id = invoices.id
               WHERE payments.status = 'succeeded'
           ) AS paid
    FROM $subscription_values
    WHERE trial_ends_at <= $as_of
)
SELECT month, plan, count(*) AS trials,
       count(*) FILTER (stayed) AS converted,
       count(*) FILTER (stayed AND paid) AS paying,
       (converted * 10000 // trials * 0.01)::DECIMAL(18, 1) AS conversion_pct
FROM finished
GROUP BY month, plan
