SELECT f.month_year, d.categoryid AS category_then, f.categoryid AS category_now,
    count(*) AS line_count, sum(f.revenue)::DECIMAL(28, 2) AS revenue
FROM facts f
ASOF JOIN product_days d
    ON d.productid = f.productid AND d.producttype = f.producttype AND f.tdate >= d.in_force_from
GROUP BY ALL
