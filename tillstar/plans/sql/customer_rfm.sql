SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM (
    SELECT customerid, max(tdate) AS last_date, count(DISTINCT tid) AS transactions,
        sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM facts GROUP BY ALL
)
