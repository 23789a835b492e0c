SELECT regionid, categoryid, calendar_year,
    (row_number() OVER (
        PARTITION BY regionid, categoryid, calendar_year
        ORDER BY sum(revenue) DESC, productid, producttype
    ))::INTEGER AS place,
    productid, producttype, sum(revenue)::DECIMAL(28, 2) AS revenue, count(*) AS line_count
FROM facts
GROUP BY regionid, categoryid, calendar_year, productid, producttype
QUALIFY place <= 10
