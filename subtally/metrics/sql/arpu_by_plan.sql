SELECT if(grouping(book.plan) = 1, 'Overall', book.plan) AS plan,
       count(*) AS customers,
       ((sum(annual_value) * 1000)::HUGEINT // nullif(12 * count(*), 0) * 0.001)::DECIMAL(18, 2)
           AS arpu
FROM $active_subscriptions AS book
GROUP BY ROLLUP (book.plan)
