WITH records AS (
    SELECT 'mrr' AS report, 1 AS place, to_json(r) AS record FROM $mrr_summary AS r
    UNION ALL
    SELECT 'churn', row_number() OVER (ORDER BY month), to_json(r) FROM $monthly_churn AS r
    UNION ALL
    SELECT 'ltv', r.position, to_json(r) FROM $top_ltv AS r
    UNION ALL
    SELECT 'arpu', row_number() OVER (ORDER BY arpu DESC NULLS FIRST, plan), to_json(r)
    FROM $arpu_by_plan AS r
    UNION ALL
    SELECT 'nrr', row_number() OVER (ORDER BY month), to_json(r) FROM $cohort_nrr AS r
    UNION ALL
    SELECT 'mrr-movement', row_number() OVER (ORDER BY month), to_json(r) FROM $mrr_movement AS r
), cells AS (
    SELECT *, unnest(json_keys(record)) AS field FROM records
), typed AS (
    SELECT *, record ->> field AS content,
           field IN ('month', 'name', 'country', 'plan', 'status') AS is_text
    FROM cells
    WHERE field NOT IN ('position', 'id', 'billing_cycle', 'start_date', 'end_date')
)
SELECT report, place::INTEGER AS position, field,
       if(is_text, NULL, content)::DECIMAL(18, 2) AS number_value,
       if(is_text, content, NULL) AS text_value
FROM typed
