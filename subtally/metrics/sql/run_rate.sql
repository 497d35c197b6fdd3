SELECT coalesce(summary.mrr, 0) AS mrr,
       coalesce(summary.arr, 0) AS arr,
       ((coalesce(summary.mrr, 0) * 1000)::HUGEINT // 30 * 0.001)::DECIMAL(18, 2) AS daily_run_rate
FROM $mrr_summary AS summary
