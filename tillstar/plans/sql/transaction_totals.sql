SELECT storeid, tdate, tid, sum(revenue)::DECIMAL(28, 2) AS total_revenue, count(*) AS line_count
FROM facts
GROUP BY ALL
