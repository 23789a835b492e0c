SELECT storeid, tdate, count(*) AS high_value_transactions
FROM (SELECT storeid, tdate FROM facts GROUP BY storeid, tdate, tid HAVING sum(revenue) > 100)
GROUP BY ALL
