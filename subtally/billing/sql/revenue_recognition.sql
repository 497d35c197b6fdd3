WITH served AS (
    SELECT id, upper(currency) AS currency, amount, period_start,
           greatest(period_end - period_start, 1) AS days,
           unnest(generate_series(1, days)) AS day_no
    FROM invoices WHERE status <> 'void'
), earned AS (
    SELECT id, currency, amount,
           date_trunc('month', period_start + (day_no - 1)::INTEGER)::DATE AS month,
           min(day_no) = 1 AS is_first,
           ((amount * 1000)::HUGEINT * max(day_no) // days * 0.001)::DECIMAL(18, 2) AS to_date
    FROM served
    GROUP BY id, currency, amount, days, month
), shares AS (
    SELECT *, to_date - lag(to_date, 1, 0) OVER (PARTITION BY id ORDER BY month) AS share
    FROM earned
), monthly AS (
    SELECT currency, month, sum(if(is_first, amount, 0))::DECIMAL(18, 2) AS billed,
           sum(share)::DECIMAL(18, 2) AS recognized
    FROM shares GROUP BY ALL
)
SELECT *, (sum(billed - recognized) OVER (PARTITION BY currency ORDER BY month))::DECIMAL(18, 2)
              AS deferred
FROM monthly
