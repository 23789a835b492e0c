WITH opened AS (
    SELECT customerid, customername, customerzip FROM customers
    EXCEPT
    SELECT customerid, customername, customerzip FROM earlier_customers
)
SELECT customerid, DATE '2013-01-01' AS valid_from, customername, customerzip,
    if(closes, DATE '2024-12-30', DATE '2030-01-01') AS valid_until, if(closes, 'N', 'C') AS status
FROM (SELECT *, customerid IN (SELECT customerid FROM opened) AS closes FROM earlier_customers)
UNION ALL
SELECT customerid, DATE '2024-12-31', customername, customerzip, DATE '2030-01-01', 'C' FROM opened
