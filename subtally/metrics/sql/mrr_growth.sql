WITH curve AS (
    SELECT list(running_mrr ORDER BY month) AS points FROM $running_mrr
), bases AS (
    SELECT coalesce(nullif(points[-1], 0), mrr, 0) AS latest_mrr,
           coalesce(nullif(points[-2], 0), latest_mrr) AS previous_mrr,
           coalesce(nullif(points[1], 0), latest_mrr) AS first_mrr,
           coalesce(len(points) >= 2, false) AS is_curve
    FROM curve POSITIONAL JOIN $mrr_summary
)
SELECT first_mrr, previous_mrr, latest_mrr,
       if(
           is_curve AND previous_mrr > 0,
           ((latest_mrr - previous_mrr) * 100)::HUGEINT * 10000
               // (previous_mrr * 100)::HUGEINT * 0.01,
           0
       )::DECIMAL(18, 1) AS mrr_growth_pct,
       if(is_curve AND first_mrr > 0, floor(100 * (latest_mrr - first_mrr) / first_mrr + 0.5), 0)
           ::BIGINT AS total_growth_pct
FROM bases
