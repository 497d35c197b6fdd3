WITH summary AS ($mrr_summary), per_plan AS ($arpu_by_plan), figures AS (
    SELECT 'active_priced' AS check_name, active_subscriptions AS a, '=' AS relation,
           (SELECT count(*) FROM subscriptions WHERE status = 'active') AS b
    FROM summary
    UNION ALL SELECT 'mrr_positive', mrr, '>', 0 FROM summary
    UNION ALL SELECT 'arr_twelve_mrr', arr, '=',
                     (SELECT sum(annual_value) FROM $active_subscriptions)
              FROM summary
    UNION ALL SELECT 'arpu_positive',
                     ((arr * 1000)::HUGEINT // nullif(12 * active_subscriptions, 0) * 0.001)
                         ::DECIMAL(18, 2),
                     '>', 0
              FROM summary
    UNION ALL SELECT 'business_above_basic', max(arpu) FILTER (plan = 'Business'), '>',
                     max(arpu) FILTER (plan = 'Basic')
              FROM per_plan
)
SELECT check_name, a::DECIMAL(18, 2) AS actual, b::DECIMAL(18, 2) AS expected,
       if(relation = '=', a = b, a > b) IS TRUE AS passed
FROM figures
