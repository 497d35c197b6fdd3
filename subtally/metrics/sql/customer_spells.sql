-- A spell begins at a start that no earlier subscription of the customer reaches.
WITH lives AS (
    FROM subscriptions WHERE coalesce(cancelled_at > started_at, true)
), beginnings AS (
    SELECT DISTINCT customer_id, started_at AS spell_start
    FROM lives
    WHERE NOT EXISTS (
        FROM lives AS earlier
        WHERE earlier.customer_id = lives.customer_id AND earlier.started_at < lives.started_at
          AND coalesce(earlier.cancelled_at >= lives.started_at, true)
    )
), spells AS (
    SELECT lives.customer_id, spell_start, count(*) AS subscriptions,
           if(count(cancelled_at) = count(*), max(cancelled_at), NULL) AS spell_end
    FROM lives
    ASOF JOIN beginnings ON beginnings.customer_id = lives.customer_id AND started_at >= spell_start
    GROUP BY ALL
)
SELECT customer_id, (row_number() OVER in_turn)::INTEGER AS spell_no,
       spell_start, spell_end, subscriptions,
       (epoch_us(spell_start) - epoch_us(lag(spell_end) OVER in_turn)) // 86400000000 AS gap_days
FROM spells
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY spell_start)
