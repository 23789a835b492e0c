WITH opened AS (
    SELECT productid, pricetype, price FROM prices
    EXCEPT
    SELECT productid, pricetype, price FROM earlier_prices
)
SELECT e.productid, e.pricetype, DATE '2013-01-01' AS valid_from, e.price,
    if(o.productid IS NULL, DATE '2030-01-01', DATE '2024-12-30') AS valid_until,
    if(o.productid IS NULL, 'C', 'N') AS status
FROM earlier_prices e
LEFT JOIN opened o ON o.productid = e.productid AND o.pricetype = e.pricetype
UNION ALL
SELECT productid, pricetype, DATE '2024-12-31', price, DATE '2030-01-01', 'C' FROM opened
