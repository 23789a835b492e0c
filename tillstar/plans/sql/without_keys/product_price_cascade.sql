WITH opened AS (
    SELECT n.productid, n.pricetype, n.price,
        if(e.productid IS NOT NULL AND [n.productname, n.vendorid, n.categoryid]
            IS DISTINCT FROM [e.productname, e.vendorid, e.categoryid], 2, 1) AS product_version
    FROM prices n
    LEFT JOIN earlier_prices e ON e.productid = n.productid AND e.pricetype = n.pricetype
    WHERE e.productid IS NULL OR product_version = 2 OR n.price IS DISTINCT FROM e.price
)
SELECT e.productid, e.pricetype, DATE '2013-01-01' AS valid_from, 1 AS product_version, e.price,
    if(o.productid IS NULL, DATE '2030-01-01', DATE '2024-12-30') AS valid_until,
    if(o.productid IS NULL, 'C', 'N') AS status
FROM earlier_prices e
LEFT JOIN opened o ON o.productid = e.productid AND o.pricetype = e.pricetype
UNION ALL
SELECT productid, pricetype, DATE '2024-12-31', product_version, price, DATE '2030-01-01', 'C'
FROM opened
