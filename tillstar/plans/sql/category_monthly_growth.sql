WITH monthly AS (
    SELECT regionid, categoryid, month_year, date_trunc('month', tdate) AS begins,
        sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM facts GROUP BY ALL
)
SELECT m.regionid, m.categoryid, m.month_year, m.revenue,
    p.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
    CASE WHEN y.revenue > 0 THEN (m.revenue - y.revenue)::DOUBLE / y.revenue::DOUBLE END
        AS year_growth
FROM monthly m
LEFT JOIN monthly p ON p.regionid = m.regionid AND p.categoryid = m.categoryid
    AND p.begins = m.begins - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.regionid = m.regionid AND y.categoryid = m.categoryid
    AND y.begins = m.begins - INTERVAL 12 MONTH
