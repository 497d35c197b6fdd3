-- Every value of the stored tables, as text.
WITH documents AS (
    SELECT 'plans' AS table_name, to_json(plans) AS document FROM plans
    UNION ALL SELECT 'customers', to_json(customers) FROM customers
    UNION ALL SELECT 'subscriptions', to_json(subscriptions) FROM subscriptions
    UNION ALL SELECT 'invoices', to_json(invoices) FROM invoices
    UNION ALL SELECT 'payments', to_json(payments) FROM payments
    UNION ALL SELECT 'customer_events', to_json(customer_events) FROM customer_events
)
SELECT rules.*, document IS NOT NULL AS is_row, document ->> ('/' || column_name) AS value
FROM $write_rules AS rules LEFT JOIN documents USING (table_name)
