SELECT f.revenue_source, f.tid, f.productid, f.tdate, f.customerid,
    c.version AS customer_version, c.customerzip, p.version AS product_version, p.categoryid
FROM facts f
JOIN customer_versions c ON c.customerid = f.customerid
JOIN product_versions p ON p.productid = f.productid AND p.producttype = f.producttype
WHERE (c.version = 1 OR c.valid_from <= f.tdate) AND (c.status = 'C' OR f.tdate <= c.valid_until)
    AND (p.version = 1 OR p.valid_from <= f.tdate) AND (p.status = 'C' OR f.tdate <= p.valid_until)
