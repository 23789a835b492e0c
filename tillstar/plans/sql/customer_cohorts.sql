SELECT cohort, date_diff('month', first_day, tdate)::INTEGER AS months_since,
    count(DISTINCT customerid) AS active_customers, cohort_size,
    sum(revenue)::DECIMAL(28, 2) AS revenue, active_customers / cohort_size AS retention
FROM facts
JOIN (
    SELECT *, strftime(first_day, '%Y%m') AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT customerid, min(tdate) AS first_day FROM facts GROUP BY ALL)
) USING (customerid)
GROUP BY cohort, months_since, cohort_size
