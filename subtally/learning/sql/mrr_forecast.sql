WITH observed AS (
    SELECT plan, 12 - date_diff('month', day, $as_of::DATE) AS x, mrr
    FROM $daily_mrr WHERE day(day) = 1 AND x >= 1
), lines AS (
    SELECT plan, regr_intercept(coalesce(mrr, 0), x) AS base,
           regr_slope(coalesce(mrr, 0), x) AS slope
    FROM (SELECT DISTINCT plan, unnest(range(1, 13)) AS x FROM observed)
    LEFT JOIN observed USING (plan, x)
    GROUP BY plan
)
SELECT plan, (date_trunc('month', $as_of) + to_months(x::INTEGER - 12))::DATE AS month,
       greatest(base + slope * x, 0) AS forecast_mrr, 12 * forecast_mrr AS forecast_arr
FROM (SELECT *, unnest(range(13, 19)) AS x FROM lines)
