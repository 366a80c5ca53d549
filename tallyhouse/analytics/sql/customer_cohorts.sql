WITH o AS (
    SELECT lower(email) AS customer, date_created, max(date_created) OVER () AS today,
           date_trunc('month', min(date_created) OVER (PARTITION BY lower(email))) AS start
    FROM store_order
)
SELECT strftime(start, '%Y-%m') AS cohort, age::INT AS months_later, count(DISTINCT customer) AS cohort_size,
       count(DISTINCT customer) FILTER (date_diff('month', start, date_created) = age) AS active,
       active / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(0, date_diff('month', start, today))) AS age FROM o)
GROUP BY start, age
