SELECT 'payment_statuses' AS check_name, count(status)::DECIMAL(18, 2) AS actual,
       count(*)::DECIMAL(18, 2) AS expected, actual = expected AS passed
FROM payments
UNION ALL
SELECT 'some_succeeded', count(*)::DECIMAL(18, 2), 0, count(*) > 0
FROM payments WHERE status = 'succeeded'
