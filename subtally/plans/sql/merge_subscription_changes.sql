WITH records AS (
    SELECT *, sent['id'] AS id FROM $valid_records
    WHERE table_name = 'subscriptions' AND sent['id'] IS NOT NULL
), book AS (
    SELECT *, false AS inserted FROM subscriptions
    UNION ALL
    SELECT id, sent['customer_id'], sent['plan_id'],
           coalesce(sent['status'], 'active'), coalesce(sent['billing_cycle'], 'monthly'),
           coalesce(sent['started_at']::TIMESTAMPTZ, $as_of),
           sent['cancelled_at']::TIMESTAMPTZ, sent['trial_ends_at']::TIMESTAMPTZ, true
    FROM records ANTI JOIN subscriptions USING (id)
    WHERE op = 'insert'
    QUALIFY record_id = min(record_id) OVER (PARTITION BY id)
), patches AS (
    SELECT id, count(*) AS n,
           list_reduce(list(sent ORDER BY record_id), lambda a, b: map_concat(a, b)) AS patch
    FROM records WHERE op = 'update' GROUP BY id
)
SELECT id,
       coalesce(patch['customer_id'], customer_id) AS customer_id,
       coalesce(patch['plan_id'], plan_id) AS plan_id,
       coalesce(patch['status'], status) AS status,
       coalesce(patch['billing_cycle'], billing_cycle) AS billing_cycle,
       coalesce(patch['started_at']::TIMESTAMPTZ, started_at) AS started_at,
       if(map_contains(patch, 'cancelled_at'), patch['cancelled_at']::TIMESTAMPTZ, cancelled_at)
           AS cancelled_at,
       if(map_contains(patch, 'trial_ends_at'), patch['trial_ends_at']::TIMESTAMPTZ, trial_ends_at)
           AS trial_ends_at,
       inserted, coalesce(n, 0) AS updates
FROM book LEFT JOIN patches USING (id)
