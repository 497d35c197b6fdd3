SELECT coalesce(floor(sum(lifetime_revenue) / count(*) + 0.5), 0)::BIGINT AS ltv FROM $top_ltv
