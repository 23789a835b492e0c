SELECT productid, producttype, revenue, row_number() OVER w AS place,
    (sum(revenue) OVER w)::DECIMAL(28, 2) AS cumulative_revenue,
    CASE
        WHEN sum(revenue) OVER w - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN sum(revenue) OVER w - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT productid, producttype, sum(revenue)::DECIMAL(28, 2) AS revenue FROM facts GROUP BY ALL
)
WHERE revenue > 0
WINDOW w AS (ORDER BY revenue DESC, productid, producttype)
