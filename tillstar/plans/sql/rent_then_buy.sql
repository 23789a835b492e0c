WITH trade AS (
    SELECT * FROM lines JOIN headers USING (producttype, tid)
    WHERE customerid IS NOT NULL AND tdate IS NOT NULL
)
SELECT productid, count(*) AS rentals, count(wait) AS converted, avg(wait) AS avg_days_to_buy
FROM (
    SELECT r.productid, min(p.tdate - r.tdate) AS wait
    FROM (FROM trade WHERE rentaltype IN ('D', 'W')) r
    LEFT JOIN (FROM trade WHERE producttype = 'Sales' AND units > 0) p
        ON p.customerid = r.customerid AND p.productid = r.productid
        AND p.tdate BETWEEN r.tdate + 1 AND r.tdate + 90
    GROUP BY r.tid, r.productid
)
GROUP BY productid
