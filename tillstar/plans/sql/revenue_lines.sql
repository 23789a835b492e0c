SELECT k.revenue_source, l.tid, l.productid, h.customerid, h.storeid, h.tdate, k.measure_unit,
    l.units, (l.units::DECIMAL(20, 0) * p.price)::DECIMAL(18, 2) AS revenue
FROM lines l
JOIN kinds k ON k.producttype = l.producttype AND k.rentaltype IS NOT DISTINCT FROM l.rentaltype
JOIN headers h ON h.producttype = l.producttype AND h.tid = l.tid
JOIN catalogue c ON c.producttype = l.producttype AND c.productid = l.productid
JOIN price_rows p
    ON p.productid = l.productid AND p.pricetype = k.pricetype AND p.extracted_at = c.extracted_at
