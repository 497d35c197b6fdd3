-- Every value of a unique column of the stored tables.
SELECT 'plans' AS table_name, 'id' AS column_name, id AS value FROM plans
UNION ALL SELECT 'plans', 'name', name FROM plans
UNION ALL SELECT 'customers', 'id', id FROM customers
UNION ALL SELECT 'customers', 'email', email FROM customers
UNION ALL SELECT 'subscriptions', 'id', id FROM subscriptions
UNION ALL SELECT 'invoices', 'id', id FROM invoices
UNION ALL SELECT 'payments', 'id', id FROM payments
UNION ALL SELECT 'customer_events', 'id', id FROM customer_events
