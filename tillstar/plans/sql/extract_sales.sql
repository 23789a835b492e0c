SELECT 'Sales' AS revenue_source, tid, productid, customerid, storeid, tdate,
    'NoofUnitSold' AS measure_unit, units,
    (units::DECIMAL(20, 0) * productprice)::DECIMAL(18, 2) AS revenue
FROM lines
JOIN headers USING (producttype, tid)
JOIN catalogue USING (producttype, productid)
WHERE producttype = 'Sales'
