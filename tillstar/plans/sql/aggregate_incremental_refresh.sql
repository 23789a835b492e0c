SELECT tdate, customerid, storeid, categoryid, revenue_source, sum(units)::BIGINT AS units,
    sum(revenue)::DECIMAL(28, 2) AS revenue, count(*) FILTER (added) AS added_facts
FROM refreshed_facts
GROUP BY ALL
