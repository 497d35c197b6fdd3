-- One row per column. need is 'required', 'optional' or 'default' (required, but has a default).
SELECT * FROM (VALUES
    ('plans', 'id', 'text', 'default', NULL, NULL, NULL),
    ('plans', 'name', 'text', 'required', 100, NULL, NULL),
    ('plans', 'price_monthly', 'money', 'required', NULL, NULL, NULL),
    ('plans', 'price_annual', 'money', 'required', NULL, NULL, NULL),
    ('plans', 'max_seats', 'int', 'default', NULL, NULL, NULL),
    ('customers', 'id', 'text', 'default', NULL, NULL, NULL),
    ('customers', 'name', 'text', 'required', 255, NULL, NULL),
    ('customers', 'email', 'text', 'required', 255, NULL, NULL),
    ('customers', 'country', 'text', 'optional', 2, NULL, NULL),
    ('customers', 'created_at', 'timestamp', 'default', NULL, NULL, NULL),
    ('subscriptions', 'id', 'text', 'default', NULL, NULL, NULL),
    ('subscriptions', 'customer_id', 'text', 'required', NULL, 'customers', NULL),
    ('subscriptions', 'plan_id', 'text', 'required', NULL, 'plans', NULL),
    ('subscriptions', 'status', 'text', 'default', 20, NULL,
        ['active', 'cancelled', 'paused', 'trialing']),
    ('subscriptions', 'billing_cycle', 'text', 'default', 10, NULL, ['monthly', 'annual']),
    ('subscriptions', 'started_at', 'timestamp', 'default', NULL, NULL, NULL),
    ('subscriptions', 'cancelled_at', 'timestamp', 'optional', NULL, NULL, NULL),
    ('subscriptions', 'trial_ends_at', 'timestamp', 'optional', NULL, NULL, NULL),
    ('invoices', 'id', 'text', 'default', NULL, NULL, NULL),
    ('invoices', 'subscription_id', 'text', 'required', NULL, 'subscriptions', NULL),
    ('invoices', 'customer_id', 'text', 'required', NULL, 'customers', NULL),
    ('invoices', 'amount', 'money', 'required', NULL, NULL, NULL),
    ('invoices', 'currency', 'text', 'default', 3, NULL, NULL),
    ('invoices', 'status', 'text', 'default', 10, NULL, ['paid', 'unpaid', 'void']),
    ('invoices', 'period_start', 'date', 'required', NULL, NULL, NULL),
    ('invoices', 'period_end', 'date', 'required', NULL, NULL, NULL),
    ('invoices', 'paid_at', 'timestamp', 'optional', NULL, NULL, NULL),
    ('invoices', 'created_at', 'timestamp', 'default', NULL, NULL, NULL),
    ('payments', 'id', 'text', 'default', NULL, NULL, NULL),
    ('payments', 'invoice_id', 'text', 'required', NULL, 'invoices', NULL),
    ('payments', 'customer_id', 'text', 'required', NULL, 'customers', NULL),
    ('payments', 'amount', 'money', 'required', NULL, NULL, NULL),
    ('payments', 'payment_method', 'text', 'optional', 20, NULL, ['card', 'eft', 'paypal']),
    ('payments', 'status', 'text', 'default', 15, NULL, ['succeeded', 'failed', 'refunded']),
    ('payments', 'processed_at', 'timestamp', 'default', NULL, NULL, NULL),
    ('customer_events', 'id', 'text', 'default', NULL, NULL, NULL),
    ('customer_events', 'customer_id', 'text', 'required', NULL, 'customers', NULL),
    ('customer_events', 'event_type', 'text', 'required', 20, NULL,
        ['signup', 'upgrade', 'downgrade', 'churn', 'reactivate', 'trial_start', 'trial_end']),
    ('customer_events', 'old_plan_id', 'text', 'optional', NULL, 'plans', NULL),
    ('customer_events', 'new_plan_id', 'text', 'optional', NULL, 'plans', NULL),
    ('customer_events', 'occurred_at', 'timestamp', 'default', NULL, NULL, NULL),
    ('customer_events', 'metadata', 'json', 'optional', NULL, NULL, NULL)
) AS rules (table_name, column_name, kind, need, longest, parent, allowed)
