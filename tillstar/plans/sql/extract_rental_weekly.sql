SELECT 'Weekly Rental' AS revenue_source, tid, productid, customerid, storeid, tdate,
    'Duration In Weeks' AS measure_unit, units,
    (units::DECIMAL(20, 0) * productpriceweekly)::DECIMAL(18, 2) AS revenue
FROM lines
JOIN headers USING (producttype, tid)
JOIN catalogue USING (producttype, productid)
WHERE rentaltype = 'W'
