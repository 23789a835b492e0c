SELECT regionid, categoryid, month_year, sum(revenue)::DECIMAL(28, 2) AS revenue,
    sum(if(revenue_source = 'Sales', revenue, 0))::DECIMAL(28, 2) AS sales_revenue,
    count(DISTINCT tid) AS transactions, count(DISTINCT customerid) AS customers
FROM facts
GROUP BY CUBE (regionid, categoryid, month_year)
HAVING count(*) > 0
