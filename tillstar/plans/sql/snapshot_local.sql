SELECT storeid, tdate, sum(revenue)::DECIMAL(28, 2) AS local_revenue,
    count(DISTINCT tid) AS local_transactions
FROM facts
WHERE is_local
GROUP BY ALL
