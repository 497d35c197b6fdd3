WITH RECURSIVE traits AS (
    SELECT id, nullif(lower(trim(COLUMNS(['email', 'name', 'country']), ' ')), '') FROM customers
), links AS (
    SELECT a.id AS here, b.id AS there FROM traits AS a JOIN traits AS b USING (email)
    UNION
    SELECT a.id, b.id FROM traits AS a JOIN traits AS b USING (name, country)
), reachable AS (
    SELECT id, id AS other FROM customers
    UNION
    SELECT id, there FROM reachable JOIN links ON here = other
)
SELECT id, group_id,
       count(*) OVER firm AS group_size,
       min(created_at) OVER firm AS first_created_at,
       (sum(lifetime_revenue) OVER firm)::DECIMAL(18, 2) AS group_revenue
FROM (SELECT id, min(other) AS group_id FROM reachable GROUP BY id)
JOIN customers USING (id)
JOIN $ltv_per_customer USING (id)
WINDOW firm AS (PARTITION BY group_id)
