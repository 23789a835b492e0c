SELECT tdate, customerid, storeid, categoryid, revenue_source, measure_unit,
    sum(units)::BIGINT AS units, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM facts
GROUP BY ALL
