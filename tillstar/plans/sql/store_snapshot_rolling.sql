WITH daily AS (
    SELECT storeid, tdate, sum(revenue) AS revenue FROM facts GROUP BY ALL
),
days AS (
    SELECT storeid, fulldate AS tdate
    FROM (SELECT storeid, min(tdate) AS opens, max(tdate) AS closes FROM daily GROUP BY ALL)
    JOIN calendar ON fulldate BETWEEN opens AND closes
)
SELECT storeid, tdate, coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue,
    (sum(total_revenue) OVER (PARTITION BY storeid ORDER BY tdate RANGE INTERVAL 6 DAYS PRECEDING))
        ::DECIMAL(28, 2) AS revenue_7d,
    (sum(total_revenue) OVER (PARTITION BY storeid ORDER BY tdate RANGE INTERVAL 27 DAYS PRECEDING))
        ::DECIMAL(28, 2) AS revenue_28d,
    (sum(total_revenue) OVER (PARTITION BY storeid, year(tdate), month(tdate) ORDER BY tdate))
        ::DECIMAL(28, 2) AS revenue_mtd,
    (sum(total_revenue) OVER (PARTITION BY storeid, year(tdate) ORDER BY tdate))
        ::DECIMAL(28, 2) AS revenue_ytd
FROM days LEFT JOIN daily USING (storeid, tdate)
