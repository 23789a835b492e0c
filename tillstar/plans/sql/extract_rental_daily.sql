SELECT 'Daily Rental' AS revenue_source, tid, productid, customerid, storeid, tdate,
    'Duration In Days' AS measure_unit, units,
    (units::DECIMAL(20, 0) * productpricedaily)::DECIMAL(18, 2) AS revenue
FROM lines
JOIN headers USING (producttype, tid)
JOIN catalogue USING (producttype, productid)
WHERE rentaltype = 'D'
