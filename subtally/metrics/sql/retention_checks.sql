-- Every customer at every age up to a year or the present, whichever is later.
WITH ages AS (
    SELECT customer_id, cohort_month AS cohort, started_at AS first_start,
           unnest(range(greatest(13, date_diff('month', cohort_month, $as_of::DATE)))) AS age
    FROM $signup_cohorts
), checks AS (
    SELECT customer_id, cohort, age, first_start + to_months(age::INTEGER) AS moment FROM ages
)
SELECT *, EXISTS (
           FROM subscriptions
           WHERE subscriptions.customer_id = checks.customer_id
             AND started_at <= moment AND coalesce(cancelled_at > moment, true)
       ) AS is_retained
FROM checks
