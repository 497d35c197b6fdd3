SELECT name, id, price_monthly, price_annual, max_seats, false AS inserted FROM plans
UNION ALL
SELECT tier, sha256('standard tier|' || tier)[:32]::UUID::VARCHAR,
       monthly::DECIMAL(10, 2), annual::DECIMAL(10, 2), seats, true
FROM (VALUES ('Basic', 199, 1990, 3), ('Pro', 499, 4990, 10), ('Business', 999, 9990, 50))
    AS standard (tier, monthly, annual, seats)
WHERE tier NOT IN (SELECT name FROM plans)
