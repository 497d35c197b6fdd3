-- What a customer holds when a month opens and when it closes, in thousandths a year.
WITH held AS (
    SELECT customer_id, day AS month, sum(thousandths) AS worth
    FROM $daily_holdings WHERE day(day) = 1 GROUP BY ALL
)
SELECT customer_id, month, opening.worth IS NOT NULL AS was_there,
       coalesce(opening.worth, 0) AS a, coalesce(closing.worth, 0) AS b
FROM held AS opening
FULL JOIN (
    SELECT * REPLACE ((month - INTERVAL 1 MONTH)::DATE AS month) FROM held
) AS closing USING (customer_id, month)
WHERE month < date_trunc('month', $as_of)::DATE
